-- The identifying columns of the three sources, one row per source row and column.
SELECT 'raw_blocks' AS table_name, ingest_seq, coin_symbol,
       unnest(['block_id', 'coin_symbol', 'block_hash']) AS column_name,
       unnest([block_id::VARCHAR, coin_symbol, block_hash]) AS cell
FROM raw_blocks
UNION ALL
SELECT 'raw_transactions', ingest_seq, coin_symbol,
       unnest(['tx_hash', 'coin_symbol']), unnest([tx_hash, coin_symbol])
FROM raw_transactions
UNION ALL
SELECT 'raw_quotes', ingest_seq, NULL, unnest(['coin_id', 'price_date']), unnest([coin_id, price_date::VARCHAR])
FROM raw_quotes
