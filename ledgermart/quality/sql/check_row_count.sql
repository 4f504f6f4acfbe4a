-- needs: dated_source_rows
WITH minimums AS (
    SELECT *, unnest(['BTC', 'ETH', 'DOGE']) AS coin_symbol
    FROM (VALUES ('raw_blocks', 1), ('raw_transactions', 10), ('raw_quotes', 1)) t (table_name, min_rows)
), expected AS (
    SELECT *, unnest(generate_series(DATE '2023-11-01', DATE '2024-01-30', INTERVAL 1 DAY))::DATE AS data_date
    FROM minimums
)
SELECT table_name, coin_symbol, data_date, count(ingest_seq) AS row_count, min_rows,
       if(count(ingest_seq) >= min_rows, 'PASS', 'FAIL') AS status
FROM expected LEFT JOIN dated_source_rows USING (table_name, coin_symbol, data_date)
GROUP BY table_name, coin_symbol, data_date, min_rows
