-- needs: current_blocks, current_transactions
SELECT coin_symbol, block_id, transaction_count AS declared_count, fee_usd AS declared_fee_usd,
       coalesce(n, 0) AS loaded_count, coalesce(fees, 0) AS loaded_fee_usd,
       CASE WHEN ingest_seq IS NULL THEN 'no_block'
            WHEN transaction_count IS NULL OR fee_usd IS NULL THEN 'undeclared'
            WHEN loaded_count < transaction_count THEN 'short'
            WHEN loaded_count > transaction_count THEN 'excess'
            WHEN loaded_fee_usd <> fee_usd THEN 'fee_differs'
            ELSE 'ok' END AS status
FROM current_blocks FULL JOIN (
    SELECT coin_symbol, block_id, count(*) AS n, sum(fee_usd) AS fees
    FROM current_transactions WHERE block_id IS NOT NULL GROUP BY ALL
) USING (coin_symbol, block_id)
