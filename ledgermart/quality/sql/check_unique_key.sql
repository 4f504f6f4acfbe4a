WITH deliveries AS (
    SELECT 'raw_blocks' AS table_name, coin_symbol AS coin, block_id::VARCHAR AS key_value,
           json_array(block_hash, block_time, transaction_count, size_bytes, difficulty::VARCHAR, guessed_miner,
                      fee_usd::VARCHAR) AS content
    FROM raw_blocks
    UNION ALL
    SELECT 'raw_transactions', coin_symbol, tx_hash,
           json_array(block_id, tx_time, fee_usd::VARCHAR, output_total_usd::VARCHAR, input_count, output_count,
                      size_bytes, is_coinbase)
    FROM raw_transactions
    UNION ALL
    SELECT 'raw_quotes', coin_id, price_date::VARCHAR,
           json_array(price_usd::VARCHAR, volume_usd::VARCHAR, market_cap_usd::VARCHAR)
    FROM raw_quotes
)
SELECT table_name, coin, key_value, count(*) AS row_count, count(DISTINCT content) AS variant_count
FROM deliveries
WHERE coin IS NOT NULL AND key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
