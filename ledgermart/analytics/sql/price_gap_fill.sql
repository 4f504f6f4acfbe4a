-- needs: observed_prices
SELECT d.coin_symbol, d.price_date, o.price_usd, o.price_date AS observed_on,
       (d.price_date - o.price_date)::INT AS days_stale, d.price_date > o.price_date AS is_filled
FROM (
    SELECT coin_symbol, unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS price_date
    FROM observed_prices GROUP BY coin_symbol
) d ASOF JOIN observed_prices o ON d.coin_symbol = o.coin_symbol AND d.price_date >= o.price_date
