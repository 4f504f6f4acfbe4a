SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM (VALUES
    ('raw_blocks', 'block_id', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM raw_blocks GROUP BY block_id HAVING count(block_id) > 1))),
    ('raw_blocks', 'block_id', 'not_null', (SELECT count(*) FROM raw_blocks WHERE block_id IS NULL)),
    ('raw_transactions', 'tx_hash', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM raw_transactions GROUP BY tx_hash HAVING count(tx_hash) > 1))),
    ('raw_transactions', 'tx_hash', 'not_null', (SELECT count(*) FROM raw_transactions WHERE tx_hash IS NULL)),
    ('raw_quotes', 'coin_id', 'not_null', (SELECT count(*) FROM raw_quotes WHERE coin_id IS NULL)),
    ('raw_quotes', 'price_date', 'not_null', (SELECT count(*) FROM raw_quotes WHERE price_date IS NULL))
) tests (table_name, column_name, test_kind, failures)
