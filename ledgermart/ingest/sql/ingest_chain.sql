-- needs: loaded_transactions
-- New ids are given without gaps here; the loader may leave gaps, but keeps this order.
WITH versions AS (
    SELECT *, row_number() OVER (ORDER BY response_seq NULLS FIRST, record_pos) AS arrival
    FROM (FROM stored_transactions UNION ALL BY NAME FROM loaded_transactions)
), winners AS (
    SELECT * REPLACE (max(id) OVER same_key AS id), min(arrival) OVER same_key AS first_arrival
    FROM versions
    WINDOW same_key AS (PARTITION BY coin_symbol, transaction_hash)
    QUALIFY arrival = max(arrival) OVER same_key
)
SELECT * EXCLUDE (response_seq, record_pos, arrival, first_arrival) REPLACE (
    coalesce(id, (SELECT coalesce(max(id), 0) FROM stored_transactions)
                 + row_number() OVER (PARTITION BY id IS NULL ORDER BY first_arrival)) AS id
)
FROM winners
