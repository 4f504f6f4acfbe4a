-- needs: observed_prices
SELECT ingest_seq, t.coin_symbol, tx_hash, tx_date, price_date, price_usd,
       output_total_usd::DOUBLE / price AS output_coins, fee_usd::DOUBLE / price AS fee_coins
FROM (SELECT DISTINCT *, tx_time::DATE AS tx_date FROM raw_transactions) t
ASOF LEFT JOIN observed_prices o ON t.coin_symbol = o.coin_symbol AND tx_date >= price_date
