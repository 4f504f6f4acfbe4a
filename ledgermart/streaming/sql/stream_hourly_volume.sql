SELECT coin_symbol, date_trunc('hour', tx_time) AS hour_start, count(*) AS tx_count,
       coalesce(sum(output_total_usd), 0) AS value_usd, coalesce(sum(fee_usd), 0) AS fee_usd
FROM (SELECT DISTINCT * FROM raw_transactions)
WHERE coin_symbol IS NOT NULL AND tx_time IS NOT NULL
GROUP BY ALL
