SELECT response_seq, 'market' AS feed, coin, request_date,
       CASE WHEN status IS NULL OR status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document, '$.market_data') = 'OBJECT' THEN 'ok'
            ELSE 'no_market_data' END AS outcome,
       CASE WHEN json_type(document, '$.id') = 'VARCHAR' THEN document ->> 'id' END AS body_coin
FROM (SELECT DISTINCT *, CASE WHEN status < 400 AND json_valid(body) THEN body END AS document FROM market_responses)
