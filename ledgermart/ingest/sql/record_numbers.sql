-- needs: chain_records
-- One row per record and numeric field: its JSON type, and its number as text if it is valid.
WITH fields (feed, field_name, whole) AS (
    VALUES ('blocks', 'id', true), ('blocks', 'transaction_count', true), ('blocks', 'output_total', false),
           ('blocks', 'output_total_usd', false), ('blocks', 'size', false), ('blocks', 'fee_total', false),
           ('blocks', 'fee_total_usd', false), ('blocks', 'difficulty', false),
           ('transactions', 'block_id', true), ('transactions', 'input_count', true),
           ('transactions', 'output_count', true), ('transactions', 'output_total', false),
           ('transactions', 'output_total_usd', false), ('transactions', 'size', false),
           ('transactions', 'fee_usd', false)
)
SELECT feed, field_name, response_seq, record_pos,
       json_type(record, '$.' || field_name) AS kind,
       trim(json_extract_string(record, '$.' || field_name), ' ') AS written,
       CASE WHEN kind = 'BOOLEAN' THEN if(written = 'true', '1', '0')
            WHEN kind = 'DOUBLE' AND whole THEN printf('%.0f', trunc(written::DOUBLE))
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN written
            WHEN kind = 'VARCHAR'
                 AND regexp_full_match(written, if(whole, '[+-]?\d+', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN written END AS number
FROM fields LEFT JOIN chain_records USING (feed)
