-- needs: normalize_transactions, loaded_blocks
-- The number of rows of each transaction response that has any, and the first rule that they break.
WITH checked AS (
    SELECT *,
           EXISTS (FROM stored_blocks b WHERE b.block_id = t.block_height AND b.coin_symbol = t.coin_symbol)
           OR EXISTS (FROM loaded_blocks b WHERE b.block_id = t.block_height AND b.coin_symbol = t.coin_symbol
                                             AND b.response_seq < t.response_seq) AS has_block
    FROM normalize_transactions t
)
SELECT response_seq, count(*) AS row_count,
       CASE WHEN bool_or(transaction_hash IS NULL OR block_height IS NULL OR input_count IS NULL
                         OR output_count IS NULL OR time_utc IS NULL OR output_btc IS NULL OR output_usd IS NULL
                         OR transaction_fee_usd IS NULL OR is_coinbase IS NULL) THEN 'not_null'
            WHEN bool_or(length(transaction_hash) > 64) THEN 'too_long'
            WHEN bool_or(coin_symbol NOT IN (SELECT coin_symbol FROM coins)) THEN 'unknown_coin'
            WHEN bool_or(NOT has_block) THEN 'missing_block' END AS reason
FROM checked
GROUP BY response_seq
