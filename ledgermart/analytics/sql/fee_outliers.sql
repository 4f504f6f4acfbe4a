-- needs: current_transactions
WITH rated AS (
    SELECT coin_symbol, tx_hash, tx_date, fee_usd, size_bytes,
           ((((fee_usd * 100)::HUGEINT * 2000000 + size_bytes) // (2 * size_bytes::HUGEINT))::DECIMAL(28, 0)
            * 0.00000001)::DECIMAL(28, 8) AS fee_rate
    FROM current_transactions
    WHERE tx_time IS NOT NULL AND fee_usd > 0 AND size_bytes > 0
)
SELECT * FROM rated JOIN (
    SELECT coin_symbol, tx_date, list_sort(list(fee_rate))[(count(*) + 1) // 2] AS median_rate
    FROM rated GROUP BY ALL
) USING (coin_symbol, tx_date)
WHERE fee_rate > 20 * median_rate
