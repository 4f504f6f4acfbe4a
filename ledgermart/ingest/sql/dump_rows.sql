-- The standard fields of every dump line, found by the names in its file's first line.
WITH split_lines AS (
    SELECT file_name, line_no, line_text, [
        if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)
    ] AS fields
    FROM dump_lines
    WHERE ends_with(file_name, '.tsv')
), headed AS (
    SELECT *, first_value(fields) OVER in_file AS header
    FROM split_lines
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1 AND line_text <> ''
), named AS (
    SELECT file_name, line_no, map_from_entries([
        (name, fields[len(header) + 1 - list_position(list_reverse(header), name)])
        FOR name IN list_distinct(header)
    ]) AS f
    FROM headed
)
SELECT file_name, line_no, f['block_id'] AS block_id, f['hash'] AS hash, f['time'] AS "time", f['size'] AS size,
       f['weight'] AS weight, f['version'] AS version, f['lock_time'] AS lock_time,
       f['is_coinbase'] AS is_coinbase, f['has_witness'] AS has_witness, f['input_count'] AS input_count,
       f['output_count'] AS output_count, f['input_total'] AS input_total,
       f['input_total_usd'] AS input_total_usd, f['output_total'] AS output_total,
       f['output_total_usd'] AS output_total_usd, f['fee'] AS fee, f['fee_usd'] AS fee_usd,
       f['fee_per_kb'] AS fee_per_kb, f['fee_per_kb_usd'] AS fee_per_kb_usd, f['fee_per_kwu'] AS fee_per_kwu,
       f['fee_per_kwu_usd'] AS fee_per_kwu_usd, f['cdd_total'] AS cdd_total
FROM named
