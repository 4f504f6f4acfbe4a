-- needs: ingest_blocks, ingest_chain, ingest_market
-- Every row of the star over the loaded tables and a table calendar (full_date), with all that it holds as content.
SELECT 'dim_date' AS model_name, NULL AS symbol, NULL AS full_date, NULL::DECIMAL(38, 18) AS usd,
       full_date::VARCHAR AS content
FROM calendar
UNION ALL
SELECT 'dim_cryptocurrency', NULL, NULL, NULL, coin_symbol FROM coins
UNION ALL
SELECT 'dim_block', coin_symbol, full_date, NULL,
       (block_id, hash, time_utc, transaction_count, size_bytes, difficulty)::VARCHAR
FROM ingest_blocks LEFT JOIN calendar ON full_date = time_utc::DATE
UNION ALL
SELECT 'fct_transactions_star', c.coin_symbol, full_date, t.output_usd,
       (transaction_hash, t.coin_symbol, b.block_id, transaction_fee_usd, t.output_usd, input_count, output_count,
        t.size_bytes, is_coinbase)::VARCHAR
FROM ingest_chain t
LEFT JOIN calendar ON full_date = t.time_utc::DATE
LEFT JOIN coins c ON c.coin_symbol = t.coin_symbol
LEFT JOIN ingest_blocks b ON b.coin_symbol = t.coin_symbol AND b.block_id = t.block_height
UNION ALL
SELECT 'fct_daily_market_summary', c.coin_symbol, full_date, price_usd, (price_usd, volume_usd, market_cap_usd)::VARCHAR
FROM ingest_market JOIN coins own USING (coin_symbol)
JOIN coins c ON lower(c.coin_name) = lower(own.coin_name)
JOIN calendar ON full_date = price_date
UNION ALL
SELECT 'fct_daily_block_summary', coin_symbol, full_date, sum(fee_usd)::DECIMAL(38, 18),
       (count(*), sum(transaction_count), sum(fee_usd))::VARCHAR
FROM ingest_blocks JOIN coins USING (coin_symbol) JOIN calendar ON full_date = time_utc::DATE
GROUP BY coin_symbol, full_date
