SELECT lower(coin_name) AS coin_id, price_date, price_usd, volume_usd, market_cap_usd
FROM stored_quotes LEFT JOIN coins USING (coin_symbol)
