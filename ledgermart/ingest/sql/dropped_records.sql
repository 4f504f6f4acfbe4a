-- needs: opened_chain_responses
SELECT response_seq, record_pos, feed,
       CASE WHEN coalesce(json_type(element), 'NULL') <> 'OBJECT' THEN 'not_an_object'
            WHEN feed = 'transactions' AND coalesce(json_type(element, '$.block_id'), 'NULL') = 'NULL'
            THEN 'no_block' END AS reason
FROM (
    SELECT response_seq, feed, (generate_subscripts(elements, 1) - 1)::INT AS record_pos, unnest(elements) AS element
    FROM opened_chain_responses
)
WHERE reason IS NOT NULL
