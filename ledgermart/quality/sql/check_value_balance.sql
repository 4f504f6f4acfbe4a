-- needs: dump_rows
WITH checked AS (
    SELECT file_name, trim(hash, ' ') AS hash, [
        try_cast(if(regexp_full_match(x, ' *[+-]?\d{1,28} *'), trim(x, ' '), NULL) AS DECIMAL(28, 0))
        FOR x IN [input_total, output_total, fee]
    ] AS amounts
    FROM dump_rows
    WHERE lower(trim(is_coinbase, ' ')) IN ('0', 'false')
)
SELECT file_name, hash, amounts[1] AS input_total, amounts[2] AS output_total, amounts[3] AS fee,
       (amounts[1] - amounts[2] - amounts[3])::DECIMAL(30, 0) AS imbalance
FROM checked
WHERE imbalance <> 0
