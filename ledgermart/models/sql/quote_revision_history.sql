WITH deliveries AS (
    SELECT DISTINCT * REPLACE (lower(coin_id) AS coin_id), [price_usd, volume_usd, market_cap_usd] AS measures
    FROM raw_quotes
    WHERE coin_id IS NOT NULL AND price_date IS NOT NULL
), starts AS (
    FROM deliveries
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY coin_id, price_date ORDER BY ingest_seq)
)
SELECT coin_id, price_date, (row_number() OVER history)::INT AS version_no, price_usd, volume_usd, market_cap_usd,
       loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY coin_id, price_date ORDER BY ingest_seq)
