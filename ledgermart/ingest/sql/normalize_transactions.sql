-- needs: records_with_numbers
SELECT response_seq, record_pos, coin_symbol, hash AS transaction_hash,
       try_cast(n['block_id'] AS BIGINT) AS block_height,
       try_cast(n['input_count'] AS INT) AS input_count,
       try_cast(n['output_count'] AS INT) AS output_count,
       time_utc,
       (try_cast(n['output_total'] AS DECIMAL(20, 0)) * 0.00000001)::DECIMAL(20, 8) AS output_btc,
       try_cast(n['output_total_usd'] AS DECIMAL(20, 2)) AS output_usd,
       try_cast(n['fee_usd'] AS DECIMAL(20, 2)) AS transaction_fee_usd,
       CASE WHEN json_type(record, '$.is_coinbase') IS NULL THEN false
            WHEN json_type(record, '$.is_coinbase') = 'BOOLEAN' THEN (record ->> 'is_coinbase') = 'true'
            END AS is_coinbase,
       try_cast(trunc(try_cast(raw['size'] AS DECIMAL(38, 18))) AS INT) AS size_bytes
FROM records_with_numbers
WHERE feed = 'transactions' AND json_type(record, '$.block_id') <> 'NULL'
