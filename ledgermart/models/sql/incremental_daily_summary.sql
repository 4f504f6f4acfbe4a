-- needs: current_transactions
SELECT coin_symbol, tx_date, count(*) AS tx_count,
       coalesce(sum(output_total_usd), 0) AS output_total_usd, coalesce(sum(fee_usd), 0) AS fee_usd
FROM current_transactions
WHERE tx_time IS NOT NULL
GROUP BY ALL
