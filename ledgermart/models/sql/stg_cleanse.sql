SELECT * FROM (
    SELECT * EXCLUDE (loaded_at)
             REPLACE (lower(trim(tx_hash, ' ')) AS tx_hash, upper(trim(coin_symbol, ' ')) AS coin_symbol)
    FROM raw_transactions
)
WHERE coin_symbol NOT IN ('', 'TEST') AND tx_time IS NOT NULL AND regexp_full_match(tx_hash, '(0x)?[0-9a-f]{64}')
