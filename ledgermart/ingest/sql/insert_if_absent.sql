-- needs: loaded_transactions
SELECT * EXCLUDE (id, response_seq, record_pos), id IS NULL AS is_new
FROM (FROM stored_transactions UNION ALL BY NAME FROM loaded_transactions)
QUALIFY row_number() OVER (
    PARTITION BY coin_symbol, transaction_hash ORDER BY response_seq NULLS FIRST, record_pos
) = 1
