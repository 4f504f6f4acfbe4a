-- needs: dump_rows
SELECT *, CASE lower(split_part(file_name, '_', 1))
              WHEN 'bitcoin' THEN 'BTC' WHEN 'ethereum' THEN 'ETH' WHEN 'dogecoin' THEN 'DOGE'
              ELSE upper(split_part(file_name, '_', 1)) END AS coin_symbol
FROM dump_rows
