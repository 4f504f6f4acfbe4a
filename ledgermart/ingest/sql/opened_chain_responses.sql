-- Each distinct chain response with its outcome and the elements of its data array.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN status < 400 AND json_valid(body) THEN body END AS document
    FROM chain_responses
)
SELECT response_seq, feed, coin, request_date, status,
       CASE WHEN status IS NULL OR status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN json_extract(document, '$.data[*]') ELSE [] END AS elements
FROM parsed
