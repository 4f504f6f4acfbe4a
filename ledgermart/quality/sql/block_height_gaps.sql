-- needs: current_blocks
SELECT coin_symbol, block_id + 1 AS first_missing, lead(block_id) OVER chain - 1 AS last_missing,
       last_missing - block_id AS missing_count, block_time AS time_before,
       lead(block_time) OVER chain AS time_after
FROM current_blocks JOIN coins USING (coin_symbol)
WINDOW chain AS (PARTITION BY coin_symbol ORDER BY block_id)
QUALIFY missing_count > 0
