WITH requests AS (
    SELECT DISTINCT response_seq, status,
           (SELECT min(coin_symbol) FROM coins WHERE lower(coin_name) = lower(coin)) AS coin_symbol,
           CASE WHEN regexp_full_match(request_date, '\d\d-\d\d-\d{4}')
                THEN try_strptime(request_date, '%d-%m-%Y')::DATE END AS price_date,
           CASE WHEN json_valid(body) THEN body END AS document
    FROM market_responses
), measured AS (
    SELECT *, [
        CASE WHEN regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(written AS DECIMAL(38, 18)) END
        FOR written IN json_extract_string(document, [
            '$.market_data.current_price.usd', '$.market_data.total_volume.usd', '$.market_data.market_cap.usd'
        ])
    ] AS usd
    FROM requests
)
SELECT response_seq, coin_symbol, price_date,
       CASE WHEN coin_symbol IS NULL OR price_date IS NULL THEN 'bad_request'
            WHEN status IS NULL OR status >= 400 THEN 'http_error'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document, '$.market_data') IS DISTINCT FROM 'OBJECT' THEN 'no_market_data'
            WHEN list_count(usd) < 3 THEN 'incomplete'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN usd[1] END AS price_usd,
       CASE WHEN outcome = 'ok' THEN usd[2] END AS volume_usd,
       CASE WHEN outcome = 'ok' THEN usd[3] END AS market_cap_usd
FROM measured
