-- needs: load_all_or_nothing, normalize_market
-- Each distinct response of both providers with its verdict.
SELECT DISTINCT response_seq, feed, coin, request_date, status, loaded_at, body, verdict, row_count, reason,
       CASE WHEN regexp_full_match(request_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(request_date AS DATE) END AS request_day
FROM chain_responses JOIN load_all_or_nothing USING (response_seq, feed)
UNION ALL
SELECT DISTINCT response_seq, 'market', coin, request_date, status, loaded_at, body,
       if(outcome = 'ok', 'loaded', 'empty'), (outcome = 'ok')::INT, nullif(outcome, 'ok'), price_date
FROM market_responses JOIN normalize_market USING (response_seq)
