SELECT coin_symbol, count(*) AS tx_count, count(fee_usd) AS fee_count, avg(fee_usd) AS avg_fee_usd
FROM raw_transactions
GROUP BY ALL
