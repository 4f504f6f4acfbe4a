WITH calendar AS (
    SELECT day::DATE AS full_date FROM generate_series(DATE '2010-01-01', DATE '2029-01-31', INTERVAL 1 DAY) t (day)
), first_run AS (
    WITH chain_responses AS (
        FROM chain_responses QUALIFY max(loaded_at) OVER (ORDER BY response_seq) < '2024-01-31'
    ), market_responses AS (
        FROM market_responses QUALIFY max(loaded_at) OVER (ORDER BY response_seq) < '2024-01-31'
    ), calendar AS (
        FROM calendar WHERE full_date <= '2029-01-30'
    )
    SELECT DISTINCT (model_name, symbol, full_date, content)::VARCHAR FROM (
        -- needs: star_rows
        FROM star_rows
    )
)
SELECT model_name, symbol, full_date, count(*) AS row_count,
       count(*) FILTER ((model_name, symbol, full_date, content)::VARCHAR NOT IN (FROM first_run)) AS changed_rows,
       sum(usd) AS usd_total
FROM (
    -- needs: star_rows
    FROM star_rows
)
GROUP BY model_name, symbol, full_date
