-- needs: response_verdicts
SELECT feed, lower(coin) AS coin, request_day, count(*) AS responses,
       count(*) FILTER (status IS NULL OR status >= 400) AS failed_calls,
       count(*) FILTER (verdict = 'rejected') AS rejected,
       sum(if(verdict = 'loaded', row_count, 0))::BIGINT AS rows_loaded
FROM response_verdicts
GROUP BY ALL
