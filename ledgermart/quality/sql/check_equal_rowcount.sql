-- needs: fct_transactions_star, dim_block, fct_daily_market_summary
SELECT *, abs(source_rows - model_rows) AS difference, if(source_rows = model_rows, 'PASS', 'FAIL') AS status
FROM (VALUES
    ('fct_transactions_star', 'raw_transactions',
     (SELECT count(*) FROM raw_transactions), (SELECT count(*) FROM fct_transactions_star)),
    ('dim_block', 'raw_blocks', (SELECT count(*) FROM raw_blocks), (SELECT count(*) FROM dim_block)),
    ('fct_daily_market_summary', 'raw_quotes',
     (SELECT count(*) FROM raw_quotes), (SELECT count(*) FROM fct_daily_market_summary))
) counts (model_name, source_name, source_rows, model_rows)
