-- needs: source_cells
SELECT table_name, ingest_seq, column_name, count(*) AS row_count FROM source_cells WHERE cell IS NULL GROUP BY ALL
