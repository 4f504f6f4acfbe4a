-- Every source row with its coin and the day that it is about.
SELECT 'raw_blocks' AS table_name, ingest_seq, loaded_at, coin_symbol, block_time::DATE AS data_date FROM raw_blocks
UNION ALL
SELECT 'raw_transactions', ingest_seq, loaded_at, coin_symbol, tx_time::DATE FROM raw_transactions
UNION ALL
SELECT 'raw_quotes', ingest_seq, loaded_at,
       CASE lower(coin_id) WHEN 'bitcoin' THEN 'BTC' WHEN 'ethereum' THEN 'ETH' WHEN 'dogecoin' THEN 'DOGE' END,
       price_date
FROM raw_quotes
