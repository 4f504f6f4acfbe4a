SELECT block_id, coin_symbol, hash AS block_hash, time_utc AS block_time, transaction_count, size_bytes, difficulty,
       guessed_miner, fee_usd
FROM stored_blocks
