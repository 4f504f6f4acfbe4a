-- needs: opened_chain_responses
SELECT response_seq, feed, coin, request_date, outcome,
       len(elements)::INT AS element_count,
       len([e FOR e IN elements IF json_type(e) = 'OBJECT'])::INT AS record_count
FROM opened_chain_responses
