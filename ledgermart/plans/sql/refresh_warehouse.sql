-- needs: ingest_blocks, ingest_chain, ingest_market
WITH raw_blocks AS (
    SELECT 1 AS ingest_seq, *, hash AS block_hash, time_utc AS block_time FROM ingest_blocks
), raw_transactions AS (
    SELECT 1 AS ingest_seq, *, transaction_hash AS tx_hash, block_height AS block_id, time_utc AS tx_time,
           transaction_fee_usd AS fee_usd, output_usd AS output_total_usd
    FROM ingest_chain
), raw_quotes AS (
    SELECT q.* EXCLUDE (coin_symbol), lower(coin_name) AS coin_id, NULL AS loaded_at
    FROM ingest_market q LEFT JOIN coins USING (coin_symbol)
)
SELECT *, max(failed_rows) OVER () = 0 AS released FROM (
    -- needs: dim_block, fct_transactions_star, fct_daily_market_summary, fct_daily_block_summary
    SELECT 'dim_date' AS model_name, DATE '2029-01-31' - DATE '2010-01-01' + 1 AS row_count,
           0 AS failed_rows, NULL AS usd_total
    UNION ALL
    SELECT 'dim_cryptocurrency', count(*), 0, NULL FROM coins
    UNION ALL
    SELECT 'dim_block', count(*), count(*) FILTER (block_date_key IS NULL), NULL FROM dim_block
    UNION ALL
    SELECT 'fct_transactions_star', count(*),
           count(*) FILTER (transaction_date_key IS NULL OR crypto_key IS NULL OR block_pk IS NULL
                            OR fee_usd < 0 OR output_total_usd < 0),
           sum(output_total_usd)
    FROM fct_transactions_star
    UNION ALL
    SELECT 'fct_daily_market_summary', count(*),
           count(*) FILTER (price_usd < 0 OR volume_usd < 0 OR market_cap_usd < 0), NULL
    FROM fct_daily_market_summary
    UNION ALL
    SELECT 'fct_daily_block_summary', count(*), count(*) FILTER (total_fees_collected_on_day_usd < 0),
           sum(total_fees_collected_on_day_usd)
    FROM fct_daily_block_summary
)
