-- needs: current_transactions, current_blocks
WITH transactions AS (
    SELECT coin_symbol, tx_date AS price_date, count(*) AS txs, sum(output_total_usd) AS moved, sum(fee_usd) AS fees
    FROM current_transactions WHERE tx_time IS NOT NULL GROUP BY ALL
), blocks AS (
    SELECT coin_symbol, block_time::DATE AS price_date, count(*) AS mined
    FROM current_blocks WHERE block_time IS NOT NULL GROUP BY ALL
)
SELECT coin_symbol, price_date AS activity_date, coalesce(txs, 0) AS tx_count, coalesce(mined, 0) AS block_count,
       coalesce(moved, 0) AS value_usd, coalesce(fees, 0) AS fee_usd, price_usd, volume_usd, market_cap_usd,
       CASE WHEN moved > 0 THEN market_cap_usd::DOUBLE / moved::DOUBLE END AS cap_to_value
FROM (FROM transactions FULL JOIN blocks USING (coin_symbol, price_date))
LEFT JOIN stored_quotes USING (coin_symbol, price_date)
