-- needs: response_verdicts, opened_chain_responses
WITH answers AS (
    SELECT v.feed, lower(v.coin) AS coin, request_day, v.response_seq, page_no,
           if(v.feed = 'market', v.request_date, page_no::VARCHAR) AS page,
           coalesce(nullif(opened.outcome, 'ok'), reason) AS problem
    FROM response_verdicts v
    LEFT JOIN opened_chain_responses opened ON v.feed <> 'market' AND opened.response_seq = v.response_seq
    LEFT JOIN (SELECT DISTINCT * FROM chain_requests) r ON v.feed <> 'market' AND r.response_seq = v.response_seq
)
SELECT a.feed, a.coin, a.request_day, a.page_no, a.response_seq, a.problem,
       if(count(later.feed) FILTER (later.problem IS NULL AND (a.page IS NULL OR later.page IS NULL)) > 0,
          'unconfirmed', 'open') AS state
FROM answers a LEFT JOIN answers later ON later.feed = a.feed AND later.coin = a.coin
    AND later.request_day IS NOT DISTINCT FROM a.request_day AND later.response_seq > a.response_seq
WHERE a.problem IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (later.page = a.page) = 0
