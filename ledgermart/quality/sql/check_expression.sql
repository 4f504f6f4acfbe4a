SELECT *, count(*) AS row_count FROM (
    SELECT 'fee_not_negative' AS rule_name, 'raw_transactions' AS table_name, ingest_seq
    FROM raw_transactions WHERE fee_usd < 0
    UNION ALL
    SELECT 'size_positive', 'raw_transactions', ingest_seq FROM raw_transactions WHERE size_bytes <= 0
    UNION ALL
    SELECT 'price_not_negative', 'raw_quotes', ingest_seq FROM raw_quotes WHERE price_usd < 0
)
GROUP BY ALL
