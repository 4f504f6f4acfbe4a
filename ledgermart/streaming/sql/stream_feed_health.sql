WITH responses AS (
    SELECT DISTINCT response_seq, feed, lower(coin) AS coin, status, loaded_at FROM chain_responses
    UNION ALL
    SELECT DISTINCT response_seq, 'market', lower(coin), status, loaded_at FROM market_responses
), paused AS (
    SELECT *,
           loaded_at > lag(loaded_at) OVER (PARTITION BY feed, coin ORDER BY loaded_at) + INTERVAL 10 MINUTE AS starts
    FROM responses
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY feed, coin ORDER BY loaded_at) AS burst FROM paused
)
SELECT feed, coin, min(loaded_at) AS started_at, max(loaded_at) AS ended_at, count(*) AS responses,
       count(*) FILTER (status IS NULL OR status >= 400) AS failed_calls, count(*) FILTER (status = 429) AS throttled
FROM numbered
GROUP BY feed, coin, burst
