WITH sources (table_name, max_loaded_at, warn_hours, error_hours) AS (
    SELECT 'raw_blocks', max(loaded_at), 24, 48 FROM raw_blocks
    UNION ALL
    SELECT 'raw_quotes', max(loaded_at), 48, NULL FROM raw_quotes
)
SELECT table_name, checked_at, max_loaded_at,
       floor((epoch_us(checked_at) - epoch_us(max_loaded_at)) / 1e6)::BIGINT AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > error_hours * 3600 THEN 'ERROR'
            WHEN age_seconds > warn_hours * 3600 THEN 'WARN' ELSE 'PASS' END AS status
FROM (
    SELECT *, unnest(['2024-01-31 12:00:00', '2024-02-01 12:00:00', '2024-02-02 12:00:00'])::TIMESTAMP AS checked_at
    FROM sources
)
