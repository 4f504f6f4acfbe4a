WITH usable AS (
    FROM raw_transactions WHERE coin_symbol IS NOT NULL AND tx_hash IS NOT NULL AND tx_time IS NOT NULL
), first_run AS (
    SELECT *, 1 AS run_no FROM usable WHERE loaded_at < '2024-01-16'
    QUALIFY row_number() OVER (PARTITION BY coin_symbol, tx_hash ORDER BY ingest_seq DESC) = 1
), second_run AS (
    SELECT *, 2 FROM usable WHERE coalesce(tx_time >= (SELECT max(tx_time) FROM first_run), true)
)
SELECT * EXCLUDE (loaded_at) FROM (FROM first_run UNION ALL FROM second_run)
QUALIFY row_number() OVER (PARTITION BY coin_symbol, tx_hash ORDER BY run_no DESC, ingest_seq DESC) = 1
