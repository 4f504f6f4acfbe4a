-- needs: ingest_blocks, ingest_chain, upserted_quotes
-- Every row of the three tables after a load: whether its key is new, and whether the load wrote it.
SELECT 'blocks' AS feed, coin_symbol, time_utc::DATE AS data_date, output_usd,
       (coin_symbol, block_id) NOT IN (SELECT (coin_symbol, block_id) FROM stored_blocks) AS is_new,
       (coin_symbol, block_id) IN (SELECT (coin_symbol, block_id) FROM loaded_blocks) AS written
FROM ingest_blocks
UNION ALL
SELECT 'transactions', coin_symbol, time_utc::DATE, output_usd, id NOT IN (SELECT id FROM stored_transactions),
       (coin_symbol, transaction_hash) IN (SELECT (coin_symbol, transaction_hash) FROM loaded_transactions)
FROM ingest_chain
UNION ALL
SELECT 'market', coin_symbol, price_date, NULL,
       (coin_symbol, price_date) NOT IN (SELECT (coin_symbol, price_date) FROM stored_quotes),
       response_seq IS NOT NULL
FROM upserted_quotes
