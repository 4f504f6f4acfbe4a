-- needs: opened_chain_responses
-- The objects in the data arrays, with the fields that both feeds read in the same way.
SELECT *,
       CASE lower(coin) WHEN 'bitcoin' THEN 'BTC' WHEN 'ethereum' THEN 'ETH' WHEN 'dogecoin' THEN 'DOGE'
            ELSE upper(coin) END AS coin_symbol,
       CASE WHEN json_type(record, '$.hash') = 'VARCHAR' THEN record ->> 'hash' END AS hash,
       CASE WHEN regexp_full_match(record ->> 'time', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(record ->> 'time', '%Y-%m-%d %H:%M:%S') END AS time_utc
FROM (
    SELECT response_seq, feed, coin, request_date,
           (generate_subscripts(elements, 1) - 1)::INT AS record_pos, unnest(elements) AS record
    FROM opened_chain_responses
)
WHERE json_type(record) = 'OBJECT'
