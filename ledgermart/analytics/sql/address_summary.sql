SELECT coin_symbol, address, coalesce(sum(amount) FILTER (NOT is_input), 0) AS received,
       coalesce(sum(amount) FILTER (is_input), 0) AS spent, received - spent AS balance,
       count(DISTINCT tx_hash) AS tx_count, min(tx_time) AS first_seen, max(tx_time) AS last_seen
FROM (SELECT DISTINCT * FROM raw_legs WHERE address IS NOT NULL)
GROUP BY coin_symbol, address
