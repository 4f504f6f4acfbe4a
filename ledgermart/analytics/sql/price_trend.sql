-- needs: fct_daily_market_summary
SELECT price_date, crypto_symbol, count(*) AS quote_count, avg(price_usd) AS avg_price_usd
FROM fct_daily_market_summary
GROUP BY ALL
