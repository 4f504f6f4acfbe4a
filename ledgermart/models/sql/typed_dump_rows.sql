-- needs: dump_rows_with_coin
WITH texts AS (
    SELECT file_name, coin_symbol, nullif(trim(hash, ' '), '') AS tx_hash, [
        nullif(trim(x, ' '), '')
        FOR x IN [block_id, "time", fee_usd, output_total_usd, input_count, output_count, size, is_coinbase]
    ] AS t,
    [if(regexp_full_match(x, '[+-]?\d+'), x, NULL) FOR x IN t] AS wholes,
    [if(regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), x, NULL) FOR x IN t] AS reals
    FROM dump_rows_with_coin
)
SELECT file_name, tx_hash, coin_symbol,
       try_cast(wholes[1] AS BIGINT) AS block_id,
       CASE WHEN regexp_full_match(t[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(t[2], '%Y-%m-%d %H:%M:%S') END AS transaction_timestamp_utc,
       transaction_timestamp_utc::DATE AS transaction_date,
       try_cast(reals[3] AS DECIMAL(38, 18)) AS fee_usd,
       try_cast(reals[4] AS DECIMAL(38, 18)) AS output_total_usd,
       try_cast(wholes[5] AS INT) AS input_count,
       try_cast(wholes[6] AS INT) AS output_count,
       try_cast(wholes[7] AS INT) AS transaction_size_bytes,
       CASE WHEN lower(t[8]) IN ('1', 'true') THEN true
            WHEN lower(t[8]) IN ('0', 'false') THEN false END AS is_coinbase_transaction
FROM texts
WHERE [x IS NULL FOR x IN t] = [
    block_id IS NULL, transaction_timestamp_utc IS NULL, fee_usd IS NULL, output_total_usd IS NULL,
    input_count IS NULL, output_count IS NULL, transaction_size_bytes IS NULL, is_coinbase_transaction IS NULL
]
