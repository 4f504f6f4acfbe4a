WITH ranked AS (
    SELECT price_date, coin_symbol, market_cap_usd::DOUBLE / sum(market_cap_usd::DOUBLE) OVER market AS cap_share,
           (rank() OVER (market ORDER BY market_cap_usd DESC))::INT AS cap_rank
    FROM stored_quotes
    WHERE market_cap_usd > 0
    WINDOW market AS (PARTITION BY price_date)
)
SELECT r.*, earlier.cap_rank - r.cap_rank AS rank_gain
FROM ranked r LEFT JOIN ranked earlier ON earlier.coin_symbol = r.coin_symbol AND earlier.price_date = r.price_date - 1
