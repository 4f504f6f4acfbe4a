WITH daily AS (
    SELECT coin_symbol, tx_time::DATE AS tx_date, coalesce(sum(output_total_usd), 0) AS value_usd
    FROM raw_transactions
    WHERE coin_symbol IS NOT NULL AND tx_time IS NOT NULL
    GROUP BY ALL
)
SELECT d.coin_symbol, d.tx_date, d.value_usd,
       sum(e.value_usd) FILTER (e.tx_date >= d.tx_date - 6) AS trailing_7d_usd,
       sum(e.value_usd) FILTER (e.tx_date >= date_trunc('month', d.tx_date)) AS month_to_date_usd,
       sum(e.value_usd) FILTER (year(e.tx_date) = year(d.tx_date)) AS year_to_date_usd,
       coalesce(sum(e.value_usd) FILTER (e.tx_date = d.tx_date - 7), 0) AS week_before_usd
FROM daily d JOIN daily e ON e.coin_symbol = d.coin_symbol AND e.tx_date <= d.tx_date
GROUP BY ALL
