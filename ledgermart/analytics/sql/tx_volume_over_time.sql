SELECT tx_time::DATE AS tx_date, coin_symbol, count(*) AS tx_count, sum(output_total_usd) AS total_value_usd
FROM raw_transactions
GROUP BY ALL
