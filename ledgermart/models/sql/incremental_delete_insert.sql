-- needs: market_fact_deliveries
SELECT * EXCLUDE (loaded_at), if(loaded_at < '2024-01-16', 1, 2) AS run_no
FROM market_fact_deliveries
QUALIFY run_no = max(run_no) OVER (PARTITION BY price_date, crypto_key)
