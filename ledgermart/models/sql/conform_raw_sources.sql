SELECT transaction_hash AS tx_hash, coin_symbol, block_height AS block_id, time_utc AS tx_time,
       transaction_fee_usd AS fee_usd, output_usd AS output_total_usd, input_count, output_count, size_bytes,
       is_coinbase
FROM stored_transactions
