-- needs: chain_records
SELECT response_seq, record_pos, feed, lower(coin) AS coin, request_date,
       (row_number() OVER (page ORDER BY response_seq, record_pos))::INT AS arrival_rank,
       hash, count(*) OVER page AS group_records
FROM chain_records
WINDOW page AS (PARTITION BY feed, lower(coin), request_date)
QUALIFY arrival_rank <= 100
