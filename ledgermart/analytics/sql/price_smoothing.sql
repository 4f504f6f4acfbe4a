-- needs: observed_prices
SELECT coin_symbol, price_date, len(prices)::INT AS observation_no,
       list_reduce(prices, lambda average, price: price * 2 / 13 + average * 11 / 13) AS ema_12,
       list_reduce(prices, lambda average, price: price * 2 / 27 + average * 25 / 27) AS ema_26
FROM (SELECT *, list(price) OVER (PARTITION BY coin_symbol ORDER BY price_date) AS prices FROM observed_prices)
