WITH chain_responses AS (
    FROM chain_responses
    WHERE regexp_full_match(request_date, '\d{4}-\d\d-\d\d')
      AND try_cast(request_date AS DATE) BETWEEN '2023-11-01' AND '2024-01-27'
), market_responses AS (
    FROM market_responses WHERE try_strptime(request_date, '%d-%m-%Y') BETWEEN '2023-11-01' AND '2024-01-27'
)
SELECT * FROM (
    -- needs: keyed_table_rows
    SELECT feed, coin_symbol, data_date, count(*) AS row_count, count(*) FILTER (is_new) AS new_rows,
           sum(output_usd) AS output_usd
    FROM keyed_table_rows
    GROUP BY ALL
)
