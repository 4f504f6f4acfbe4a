WITH chain_responses AS (
    FROM chain_responses WHERE request_date = '2024-01-30' AND lower(coin) IN ('bitcoin', 'ethereum', 'dogecoin')
), market_responses AS (
    FROM market_responses WHERE request_date = '30-01-2024' AND lower(coin) IN ('bitcoin', 'ethereum', 'dogecoin')
), expected AS (
    SELECT unnest(['blocks', 'transactions', 'market']) AS feed, *
    FROM (VALUES ('bitcoin', 'BTC'), ('ethereum', 'ETH'), ('dogecoin', 'DOGE')) chains (coin, coin_symbol)
)
SELECT * FROM (
    -- needs: load_row_counts, keyed_table_rows
    SELECT feed, coin_symbol, coalesce(responses, 0) AS responses, coalesce(rows_loaded, 0) AS rows_loaded,
           count(*) FILTER (is_new) AS keys_inserted, count(*) FILTER (written AND NOT is_new) AS keys_updated,
           count(is_new) AS table_rows
    FROM expected LEFT JOIN load_row_counts USING (feed, coin) LEFT JOIN keyed_table_rows USING (feed, coin_symbol)
    GROUP BY ALL
)
