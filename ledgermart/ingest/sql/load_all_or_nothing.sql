-- needs: block_verdicts, transaction_verdicts
SELECT response_seq, feed, coalesce(v.row_count, 0) AS row_count,
       CASE WHEN v.row_count IS NULL THEN 'empty' WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS verdict,
       reason
FROM (SELECT DISTINCT response_seq, feed FROM chain_responses)
LEFT JOIN (FROM block_verdicts UNION ALL FROM transaction_verdicts) v USING (response_seq)
