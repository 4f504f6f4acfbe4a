-- needs: typed_dump_rows
WITH dumped AS (FROM typed_dump_rows WHERE tx_hash IS NOT NULL), matched AS (
    SELECT coin_symbol, tx_hash, count(file_name) AS dump_rows, id AS stored_id,
           block_height AS stored_block_height,
           count(*) FILTER (block_id = block_height AND transaction_timestamp_utc = time_utc
                            AND round(output_total_usd, 2) = output_usd
                            AND round(fee_usd, 2) = transaction_fee_usd) AS agreeing
    FROM dumped FULL JOIN (SELECT *, transaction_hash AS tx_hash FROM stored_transactions) USING (coin_symbol, tx_hash)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT coin_symbol, tx_hash,
           CASE WHEN stored_id IS NULL THEN 'only_dump'
                WHEN dump_rows > 0 THEN if(agreeing = 0, 'differs', NULL)
                WHEN EXISTS (FROM dumped d WHERE d.coin_symbol = m.coin_symbol AND d.block_id = stored_block_height)
                THEN 'only_store' END AS finding,
           dump_rows, stored_id, stored_block_height
    FROM matched m
)
WHERE finding IS NOT NULL
