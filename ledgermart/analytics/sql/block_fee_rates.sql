-- needs: current_transactions
SELECT coin_symbol, block_id, tx_count, rates[1] AS min_rate, rates[(tx_count + 1) // 2] AS median_rate,
       rates[(9 * tx_count + 9) // 10] AS p90_rate, rates[-1] AS max_rate, weighted_rate
FROM (
    SELECT coin_symbol, block_id, count(*) AS tx_count, list_sort(list(fee_usd::DOUBLE / size_bytes)) AS rates,
           sum(fee_usd)::DOUBLE / sum(size_bytes) AS weighted_rate
    FROM current_transactions
    WHERE block_id IS NOT NULL AND NOT is_coinbase AND fee_usd >= 0 AND size_bytes > 0
    GROUP BY ALL
)
