-- needs: current_blocks
SELECT block_time::DATE AS full_date, count(*) AS block_count
FROM current_blocks
WHERE full_date BETWEEN '2010-01-01' AND '2029-01-31'
GROUP BY ALL
