-- needs: source_cells
SELECT table_name, column_name, cell AS forbidden_value, count(*) AS row_count
FROM source_cells
WHERE column_name IN ('coin_symbol', 'coin_id') AND cell IN ('TEST', 'test', '')
   OR column_name IN ('block_hash', 'tx_hash') AND cell IN ('', repeat('0', 64))
GROUP BY ALL
