-- needs: typed_dump_rows
SELECT * EXCLUDE (file_name) FROM typed_dump_rows
