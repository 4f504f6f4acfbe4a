-- needs: current_transactions
SELECT coin_symbol, tx_date, (row_number() OVER (coin_day ORDER BY output_total_usd DESC, tx_hash))::INT AS value_rank,
       tx_hash, block_id, output_total_usd, output_total_usd / sum(output_total_usd) OVER coin_day AS day_share
FROM current_transactions
WHERE tx_time IS NOT NULL AND output_total_usd > 0
WINDOW coin_day AS (PARTITION BY coin_symbol, tx_date)
QUALIFY value_rank <= 10
