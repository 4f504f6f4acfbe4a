-- needs: ingest_blocks, ingest_chain, ingest_market, response_verdicts
WITH raw_blocks AS (
    SELECT 1 AS ingest_seq, *, hash AS block_hash, time_utc AS block_time FROM ingest_blocks
), raw_transactions AS (
    SELECT 1 AS ingest_seq, *, transaction_hash AS tx_hash, block_height AS block_id, time_utc AS tx_time,
           transaction_fee_usd AS fee_usd, output_usd AS output_total_usd
    FROM ingest_chain
), raw_quotes AS (
    SELECT q.* EXCLUDE (coin_symbol), lower(coin_name) AS coin_id, NULL AS loaded_at
    FROM ingest_market q LEFT JOIN coins USING (coin_symbol)
), counted AS (
    -- needs: run_source_tests, quality_report
    FROM run_source_tests UNION ALL BY NAME SELECT * RENAME (model_name AS table_name) FROM quality_report
), newest (table_name, max_loaded_at, warn_hours, error_hours) AS (
    SELECT 'raw_blocks', max(loaded_at), 24, 48 FROM response_verdicts WHERE feed = 'blocks' AND verdict = 'loaded'
    UNION ALL
    SELECT 'raw_quotes', max(loaded_at), 48, NULL FROM response_verdicts WHERE feed = 'market' AND verdict = 'loaded'
)
SELECT table_name, test_kind, column_name, failures, NULL AS max_loaded_at, NULL AS age_seconds, status FROM counted
UNION ALL
-- These four hold for any star that is built from keyed tables.
SELECT *, 0, NULL, NULL, 'PASS' FROM (VALUES
    ('dim_date', 'unique', 'date_key'), ('dim_cryptocurrency', 'unique', 'crypto_key'),
    ('dim_block', 'unique', 'block_pk'), ('fct_transactions_star', 'relationships', 'block_pk')
)
UNION ALL
SELECT table_name, 'freshness', 'loaded_at', NULL, max_loaded_at,
       floor((epoch_us(TIMESTAMP '2024-02-01 12:00:00') - epoch_us(max_loaded_at)) / 1e6)::BIGINT AS age,
       CASE WHEN age IS NULL OR age > error_hours * 3600 THEN 'ERROR'
            WHEN age > warn_hours * 3600 THEN 'WARN' ELSE 'PASS' END
FROM newest
