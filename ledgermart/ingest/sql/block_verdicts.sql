-- needs: normalize_blocks
-- The number of rows of each block response that has any, and the first rule that they break.
WITH owned AS (
    SELECT b.*, CASE WHEN s.hash IS NOT NULL THEN (s.block_id, s.coin_symbol) ELSE
               first_value((b.block_id, b.coin_symbol)) OVER (PARTITION BY b.hash ORDER BY response_seq, record_pos)
           END AS owner
    FROM normalize_blocks b LEFT JOIN stored_blocks s ON s.hash = b.hash
)
SELECT response_seq, count(*) AS row_count,
       CASE WHEN bool_or(block_id IS NULL OR hash IS NULL OR time_utc IS NULL OR transaction_count IS NULL
                         OR output_btc IS NULL OR output_usd IS NULL OR fee_btc IS NULL OR fee_usd IS NULL
                         OR size_kb IS NULL) THEN 'not_null'
            WHEN bool_or(length(hash) > 300 OR length(guessed_miner) > 255) THEN 'too_long'
            WHEN bool_or(coin_symbol NOT IN (SELECT coin_symbol FROM coins)) THEN 'unknown_coin'
            WHEN bool_or(owner <> (block_id, coin_symbol)) THEN 'hash_taken' END AS reason
FROM owned
GROUP BY response_seq
