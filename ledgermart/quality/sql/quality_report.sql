-- needs: fct_transactions_star, dim_block, fct_daily_market_summary
WITH star AS (FROM fct_transactions_star), market AS (FROM fct_daily_market_summary), date_keys AS (
    SELECT md5(d::DATE::VARCHAR) FROM generate_series(DATE '2010-01-01', DATE '2029-01-31', INTERVAL 1 DAY) t (d)
), tests (model_name, test_kind, column_name, failures) AS (VALUES
    ('fct_transactions_star', 'unique', 'transaction_pk',
     (SELECT count(*) FROM (SELECT 1 FROM star GROUP BY transaction_pk HAVING count(transaction_pk) > 1))),
    ('fct_transactions_star', 'not_null', 'transaction_pk', (SELECT count(*) - count(transaction_pk) FROM star)),
    ('fct_transactions_star', 'not_null', 'tx_hash', (SELECT count(*) - count(tx_hash) FROM star)),
    ('fct_transactions_star', 'not_null', 'transaction_date_key',
     (SELECT count(*) - count(transaction_date_key) FROM star)),
    ('fct_transactions_star', 'not_null', 'crypto_key', (SELECT count(*) - count(crypto_key) FROM star)),
    ('fct_transactions_star', 'not_null', 'block_pk', (SELECT count(*) - count(block_pk) FROM star)),
    ('fct_transactions_star', 'relationships', 'transaction_date_key',
     (SELECT count(*) FROM star WHERE transaction_date_key NOT IN (FROM date_keys))),
    ('fct_transactions_star', 'relationships', 'crypto_key',
     (SELECT count(crypto_key) FROM star WHERE crypto_key NOT IN (SELECT md5(coin_symbol) FROM coins))),
    ('fct_transactions_star', 'not_negative', 'fee_usd', (SELECT count(*) FROM star WHERE fee_usd < 0)),
    ('dim_block', 'unique', 'block_hash',
     (SELECT count(*) FROM (SELECT 1 FROM dim_block GROUP BY block_hash HAVING count(block_hash) > 1))),
    ('dim_block', 'not_null', 'block_hash', (SELECT count(*) - count(block_hash) FROM dim_block)),
    ('dim_block', 'relationships', 'coin_symbol',
     (SELECT count(*) FROM dim_block WHERE coin_symbol NOT IN (SELECT coin_symbol FROM coins))),
    ('fct_daily_market_summary', 'unique', 'daily_market_summary_pk',
     (SELECT count(*) FROM (SELECT 1 FROM market GROUP BY daily_market_summary_pk HAVING count(*) > 1))),
    ('fct_daily_market_summary', 'not_null', 'price_usd', (SELECT count(*) - count(price_usd) FROM market)),
    ('fct_daily_market_summary', 'not_negative', 'price_usd', (SELECT count(*) FROM market WHERE price_usd < 0))
)
SELECT *, CASE WHEN failures = 0 THEN 'PASS'
               WHEN test_kind = 'not_null' AND column_name IN ('block_pk', 'price_usd') THEN 'WARN'
               ELSE 'FAIL' END AS status
FROM tests
