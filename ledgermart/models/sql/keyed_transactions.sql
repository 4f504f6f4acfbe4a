-- The last version of each transaction, null being a key value of its own.
SELECT *, md5(coalesce(tx_hash, '_dbt_utils_surrogate_key_null_') || '-'
              || coalesce(coin_symbol, '_dbt_utils_surrogate_key_null_')) AS transaction_pk
FROM raw_transactions
QUALIFY row_number() OVER (PARTITION BY coin_symbol, tx_hash ORDER BY ingest_seq DESC) = 1
