-- needs: normalize_market
SELECT coin_symbol, price_date, price_usd, volume_usd, market_cap_usd, response_seq
FROM (FROM stored_quotes UNION ALL BY NAME FROM normalize_market WHERE outcome = 'ok')
QUALIFY row_number() OVER (PARTITION BY coin_symbol, price_date ORDER BY response_seq DESC NULLS LAST) = 1
