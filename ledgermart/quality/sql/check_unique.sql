-- needs: source_cells
SELECT table_name, column_name, cell AS repeated_value, count(*) AS row_count,
       count(DISTINCT coin_symbol) AS coin_count
FROM source_cells
WHERE column_name IN ('block_id', 'block_hash', 'tx_hash') AND cell IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
