-- needs: normalize_blocks, normalize_transactions, records_with_numbers
WITH findings AS (
    SELECT response_seq, record_pos, unnest([
        ['hash', if(length(b.hash) > 300, 'too_long', NULL)],
        ['guessed_miner', if(length(guessed_miner) > 255, 'too_long', NULL)],
        ['time_utc', if(b.time_utc IS NULL AND json_type(record, '$.time') <> 'NULL', 'bad_time', NULL)],
        ['block_id', if(block_id IS NULL, 'overflow', NULL)],
        ['transaction_count', if(transaction_count IS NULL, 'overflow', NULL)],
        ['output_btc', if(output_btc IS NULL, 'overflow', NULL)],
        ['output_usd', if(output_usd IS NULL, 'overflow', NULL)],
        ['fee_btc', if(fee_btc IS NULL, 'overflow', NULL)],
        ['fee_usd', if(fee_usd IS NULL, 'overflow', NULL)],
        ['size_kb', if(size_kb IS NULL, 'overflow', NULL)],
        ['size_bytes', if(size_bytes IS NULL AND raw['size'] IS NOT NULL, 'overflow', NULL)],
        ['difficulty', if(difficulty IS NULL AND raw['difficulty'] IS NOT NULL, 'overflow', NULL)]
    ]) AS finding, feed
    FROM normalize_blocks b JOIN records_with_numbers USING (response_seq, record_pos)
    UNION ALL
    SELECT response_seq, record_pos, unnest([
        ['transaction_hash', if(length(transaction_hash) > 64, 'too_long', NULL)],
        ['time_utc', if(t.time_utc IS NULL AND json_type(record, '$.time') <> 'NULL', 'bad_time', NULL)],
        ['block_height', if(block_height IS NULL, 'overflow', NULL)],
        ['input_count', if(input_count IS NULL, 'overflow', NULL)],
        ['output_count', if(output_count IS NULL, 'overflow', NULL)],
        ['output_btc', if(output_btc IS NULL, 'overflow', NULL)],
        ['output_usd', if(output_usd IS NULL, 'overflow', NULL)],
        ['transaction_fee_usd', if(transaction_fee_usd IS NULL, 'overflow', NULL)],
        ['size_bytes', if(size_bytes IS NULL AND raw['size'] IS NOT NULL, 'overflow', NULL)]
    ]), feed
    FROM normalize_transactions t JOIN records_with_numbers USING (response_seq, record_pos)
)
SELECT response_seq, record_pos, feed, finding[1] AS column_name, finding[2] AS problem
FROM findings
WHERE problem IS NOT NULL
