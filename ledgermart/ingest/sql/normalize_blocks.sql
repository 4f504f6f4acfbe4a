-- needs: records_with_numbers
SELECT response_seq, record_pos, try_cast(n['id'] AS BIGINT) AS block_id, coin_symbol, hash, time_utc,
       CASE WHEN json_type(record, '$.guessed_miner') IS NULL THEN 'Unknown'
            WHEN json_type(record, '$.guessed_miner') = 'VARCHAR' THEN record ->> 'guessed_miner'
            END AS guessed_miner,
       try_cast(n['transaction_count'] AS INT) AS transaction_count,
       (try_cast(n['output_total'] AS DECIMAL(20, 0)) * 0.00000001)::DECIMAL(20, 8) AS output_btc,
       try_cast(n['output_total_usd'] AS DECIMAL(20, 2)) AS output_usd,
       (try_cast(n['fee_total'] AS DECIMAL(20, 0)) * 0.00000001)::DECIMAL(20, 8) AS fee_btc,
       try_cast(n['fee_total_usd'] AS DECIMAL(20, 2)) AS fee_usd,
       try_cast(round(try_cast(n['size'] AS DECIMAL(24, 10)) * 0.0009765625, 3) AS DECIMAL(10, 3)) AS size_kb,
       try_cast(trunc(try_cast(raw['size'] AS DECIMAL(38, 18))) AS BIGINT) AS size_bytes,
       try_cast(raw['difficulty'] AS DECIMAL(30, 8)) AS difficulty
FROM records_with_numbers
WHERE feed = 'blocks'
