-- needs: current_blocks
SELECT coin_symbol, block_date, count(*) AS interval_count, count(*) FILTER (seconds < 0) AS backward_count,
       avg(seconds) AS mean_seconds, min(seconds) AS min_seconds, max(seconds) AS max_seconds
FROM (
    SELECT b.coin_symbol, b.block_time::DATE AS block_date,
           (epoch_us(b.block_time) - epoch_us(a.block_time)) / 1e6 AS seconds
    FROM current_blocks a JOIN current_blocks b ON b.coin_symbol = a.coin_symbol AND b.block_id - 1 = a.block_id
)
WHERE seconds IS NOT NULL
GROUP BY ALL
