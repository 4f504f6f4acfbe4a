-- needs: market_fact_deliveries
WITH first_run AS (SELECT * EXCLUDE (loaded_at) FROM market_fact_deliveries WHERE loaded_at < '2024-01-16')
SELECT *, 1 AS run_no FROM first_run
UNION ALL
SELECT * EXCLUDE (loaded_at), 2 FROM market_fact_deliveries
WHERE coalesce(price_date > (SELECT max(price_date) FROM first_run), true)
