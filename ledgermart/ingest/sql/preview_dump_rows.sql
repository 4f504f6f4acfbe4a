-- needs: dump_rows
SELECT (row_number() OVER (ORDER BY file_name, line_no))::INT AS row_no,
       file_name, block_id, hash, "time", output_total_usd
FROM dump_rows
QUALIFY row_no <= 5
