SELECT 'transaction_block' AS rule_name, ingest_seq, coin_symbol AS coin, block_id
FROM raw_transactions ANTI JOIN raw_blocks USING (coin_symbol, block_id)
WHERE coin_symbol IS NOT NULL AND block_id IS NOT NULL
UNION
SELECT 'transaction_coin', ingest_seq, coin_symbol, NULL
FROM raw_transactions ANTI JOIN coins USING (coin_symbol) WHERE coin_symbol IS NOT NULL
UNION
SELECT 'block_coin', ingest_seq, coin_symbol, NULL
FROM raw_blocks ANTI JOIN coins USING (coin_symbol) WHERE coin_symbol IS NOT NULL
UNION
SELECT 'quote_coin', ingest_seq, coin_id, NULL
FROM raw_quotes ANTI JOIN coins ON lower(coin_id) = lower(coin_name) WHERE coin_id IS NOT NULL
