WITH loaded_at_first AS (
    -- needs: response_verdicts
    SELECT feed, response_seq FROM response_verdicts WHERE verdict = 'loaded'
), coins AS (
    SELECT coin_symbol, coin_name FROM coins
    UNION ALL
    FROM (VALUES ('QUORVATH', 'Quorvath'), ('ETHL', 'Ethereum-legacy'), ('DOGEL', 'Dogecoin-legacy')) t (symbol, name)
    WHERE symbol NOT IN (SELECT coin_symbol FROM coins)
), records (feed, coin_symbol, record_key, value_usd, response_seq, record_pos) AS (
    -- needs: loaded_blocks, normalize_transactions, transaction_verdicts, normalize_market
    WITH blocks AS (FROM loaded_blocks UNION ALL BY NAME FROM stored_blocks), transactions AS (
        SELECT t.* FROM normalize_transactions t JOIN transaction_verdicts USING (response_seq)
        WHERE coalesce(reason, 'missing_block') = 'missing_block'
        QUALIFY bool_and((coin_symbol, block_height) IN (SELECT (coin_symbol, block_id) FROM blocks))
            OVER (PARTITION BY response_seq)
    )
    SELECT 'blocks', coin_symbol, block_id::VARCHAR, output_usd::DECIMAL(38, 18), response_seq, record_pos FROM blocks
    UNION ALL
    SELECT 'transactions', coin_symbol, transaction_hash, output_usd, response_seq, record_pos
    FROM (FROM transactions UNION ALL BY NAME FROM stored_transactions)
    UNION ALL
    SELECT 'market', coin_symbol, price_date::VARCHAR, price_usd, response_seq, 0
    FROM (FROM stored_quotes UNION ALL BY NAME FROM normalize_market WHERE outcome = 'ok')
)
SELECT * EXCLUDE (record_pos),
       response_seq IS NOT NULL AND (feed, response_seq) NOT IN (SELECT (feed, response_seq) FROM loaded_at_first)
           AS replayed
FROM records
QUALIFY row_number() OVER (
    PARTITION BY feed, coin_symbol, record_key ORDER BY response_seq DESC NULLS LAST, record_pos DESC
) = 1
