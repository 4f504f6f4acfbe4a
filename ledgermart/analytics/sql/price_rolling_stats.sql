-- needs: observed_prices
SELECT coin_symbol, price_date, daily_return,
       avg(price) OVER (history RANGE INTERVAL 6 DAY PRECEDING) AS mean_price_7d,
       stddev_samp(daily_return) OVER (history RANGE INTERVAL 29 DAY PRECEDING) AS volatility_30d,
       1 - price / max(price) OVER history AS drawdown
FROM observed_prices
WINDOW history AS (PARTITION BY coin_symbol ORDER BY price_date)
