SELECT DISTINCT response_seq, feed, coin, request_date, status, loaded_at
FROM (
    SELECT * FROM chain_responses WHERE request_date = '2024-01-30' AND feed IN ('blocks', 'transactions')
    UNION ALL BY NAME
    SELECT *, 'market' AS feed FROM market_responses WHERE request_date = '30-01-2024'
)
WHERE lower(coin) IN ('bitcoin', 'ethereum', 'dogecoin')
