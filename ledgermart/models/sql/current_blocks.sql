SELECT * FROM raw_blocks
WHERE coin_symbol IS NOT NULL AND block_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_symbol, block_id ORDER BY ingest_seq DESC) = 1
