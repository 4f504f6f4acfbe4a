-- needs: current_blocks
SELECT *, block_count / sum(block_count) OVER coin_month AS block_share,
       (rank() OVER (coin_month ORDER BY block_count DESC))::INT AS miner_rank
FROM (
    SELECT coin_symbol, date_trunc('month', block_time)::DATE AS month_start,
           coalesce(nullif(lower(trim(guessed_miner, ' ')), ''), 'unknown') AS miner,
           count(*) AS block_count, coalesce(sum(fee_usd), 0) AS fee_usd
    FROM current_blocks
    WHERE block_time IS NOT NULL
    GROUP BY ALL
)
WINDOW coin_month AS (PARTITION BY coin_symbol, month_start)
