-- needs: record_numbers
SELECT feed, field_name,
       count(response_seq) FILTER (kind IS NULL) AS absent_count,
       count(*) FILTER (kind = 'NULL') AS null_count,
       count(*) FILTER (kind <> 'NULL' AND number IS NULL) AS junk_count,
       count(number) AS valid_count,
       coalesce(sum(number::DOUBLE), 0) AS value_sum
FROM record_numbers
GROUP BY ALL
