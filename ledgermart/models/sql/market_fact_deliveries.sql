-- The rows of the daily market fact, each with the time at which its quote was loaded.
SELECT md5(price_date || '-' || md5(coin_symbol)) AS daily_market_summary_pk,
       md5(price_date::VARCHAR) AS price_date_key, md5(coin_symbol) AS crypto_key, price_date,
       coin_symbol AS crypto_symbol, price_usd, volume_usd, market_cap_usd, loaded_at
FROM raw_quotes JOIN coins ON lower(coin_id) = lower(coin_name)
WHERE price_date BETWEEN '2010-01-01' AND '2029-01-31'
