-- needs: chain_records, record_numbers
-- Each record with maps from field to number text: n with 0 for what is not valid, raw with null.
SELECT * FROM chain_records JOIN (
    SELECT response_seq, record_pos,
           map_from_entries(list((field_name, coalesce(number, '0')))) AS n,
           map_from_entries(list((field_name, number))) AS raw
    FROM record_numbers
    WHERE response_seq IS NOT NULL
    GROUP BY ALL
) USING (response_seq, record_pos)
