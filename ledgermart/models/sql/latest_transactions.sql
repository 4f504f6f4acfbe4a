-- needs: current_transactions
SELECT * EXCLUDE (loaded_at, transaction_pk, tx_date)
FROM current_transactions JOIN (
    SELECT coin_symbol, tx_hash, count(DISTINCT ingest_seq) AS version_count, min(loaded_at) AS first_loaded_at,
           count(DISTINCT block_id) > 1 AS changed_block
    FROM raw_transactions
    GROUP BY ALL
) USING (coin_symbol, tx_hash)
