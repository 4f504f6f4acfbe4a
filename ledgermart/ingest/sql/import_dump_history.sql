-- needs: dump_rows_with_coin
-- New ids are given without gaps here; the import may leave gaps.
WITH numbers AS (
    SELECT *,
           [if(regexp_full_match(x, ' *[+-]?\d+ *'), trim(x, ' '), '0')
            FOR x IN [block_id, input_count, output_count]] AS wholes,
           [if(regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), trim(x, ' '), NULL)
            FOR x IN [output_total, output_total_usd, fee_usd, size]] AS reals
    FROM dump_rows_with_coin
    WHERE block_id <> ''
), converted AS (
    SELECT file_name, line_no, coin_symbol, nullif(hash, '') AS transaction_hash,
           try_cast(wholes[1] AS BIGINT) AS block_height,
           try_cast(wholes[2] AS INT) AS input_count,
           try_cast(wholes[3] AS INT) AS output_count,
           CASE WHEN regexp_full_match("time", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime("time", '%Y-%m-%d %H:%M:%S') END AS time_utc,
           (try_cast(coalesce(reals[1], '0') AS DECIMAL(20, 0)) * 0.00000001)::DECIMAL(20, 8) AS output_btc,
           try_cast(coalesce(reals[2], '0') AS DECIMAL(20, 2)) AS output_usd,
           try_cast(coalesce(reals[3], '0') AS DECIMAL(20, 2)) AS transaction_fee_usd,
           CASE WHEN lower(is_coinbase) IN ('1', 'true') THEN true
                WHEN coalesce(lower(is_coinbase), '') IN ('0', 'false', '') THEN false END AS is_coinbase,
           try_cast(trunc(try_cast(reals[4] AS DECIMAL(38, 18))) AS INT) AS size_bytes
    FROM numbers
), accepted AS (
    SELECT * FROM converted t
    WHERE COLUMNS(* EXCLUDE (size_bytes)) IS NOT NULL AND length(transaction_hash) <= 64
      AND EXISTS (FROM stored_blocks b WHERE b.block_id = t.block_height AND b.coin_symbol = t.coin_symbol)
), versions AS (
    SELECT *, row_number() OVER (ORDER BY file_name NULLS FIRST, line_no) AS arrival
    FROM (FROM stored_transactions UNION ALL BY NAME FROM accepted)
), winners AS (
    SELECT * REPLACE (max(id) OVER same_key AS id), min(arrival) OVER same_key AS first_arrival
    FROM versions
    WINDOW same_key AS (PARTITION BY coin_symbol, transaction_hash)
    QUALIFY arrival = max(arrival) OVER same_key
)
SELECT * EXCLUDE (file_name, line_no, arrival, first_arrival) REPLACE (
    coalesce(id, (SELECT coalesce(max(id), 0) FROM stored_transactions)
                 + row_number() OVER (PARTITION BY id IS NULL ORDER BY first_arrival)) AS id
)
FROM winners
