-- needs: response_verdicts
SELECT response_seq, feed, coin, request_date, status, loaded_at, body, reason
FROM response_verdicts
WHERE reason IS NOT NULL
