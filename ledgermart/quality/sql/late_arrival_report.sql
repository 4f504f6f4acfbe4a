-- needs: dated_source_rows
SELECT *, sum(row_count) OVER (PARTITION BY table_name ORDER BY days_late)
          / sum(row_count) OVER (PARTITION BY table_name) AS cumulative_share
FROM (
    SELECT table_name, (loaded_at::DATE - data_date)::INT AS days_late, count(DISTINCT ingest_seq) AS row_count
    FROM dated_source_rows
    WHERE data_date IS NOT NULL
    GROUP BY ALL
)
