-- needs: source_cells
SELECT table_name, coin_symbol, count(*) AS row_count
FROM source_cells
WHERE column_name = 'coin_symbol' AND cell NOT IN ('BTC', 'ETH', 'DOGE')
GROUP BY ALL
