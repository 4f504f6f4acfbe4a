-- needs: observed_prices
SELECT coin_symbol, benchmark_symbol, count(*) AS day_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS beta
FROM (SELECT coin_symbol, price_date, daily_return AS y FROM observed_prices)
JOIN (SELECT coin_symbol AS benchmark_symbol, price_date, daily_return AS x FROM observed_prices) USING (price_date)
WHERE benchmark_symbol IN ('BTC', 'ETH', 'DOGE') AND coin_symbol <> benchmark_symbol
  AND x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
