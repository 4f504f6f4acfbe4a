SELECT DISTINCT t.ingest_seq AS tx_seq, b.ingest_seq AS block_seq, t.coin_symbol, tx_hash, t.block_id, block_hash,
       (epoch_us(b.loaded_at) - epoch_us(t.loaded_at)) / 1e6 AS wait_seconds
FROM raw_transactions t LEFT JOIN raw_blocks b
  ON b.coin_symbol = t.coin_symbol AND b.block_id = t.block_id
 AND b.loaded_at BETWEEN t.loaded_at - INTERVAL 24 HOUR AND t.loaded_at + INTERVAL 24 HOUR
