SELECT grouping(coin_symbol, month_start, is_coinbase)::INT AS all_mask, coin_symbol, month_start, is_coinbase,
       count(*) AS tx_count, sum(output_total_usd) AS total_value_usd
FROM (SELECT *, date_trunc('month', tx_time)::DATE AS month_start FROM raw_transactions)
GROUP BY CUBE (coin_symbol, month_start, is_coinbase)
HAVING count(*) > 0
