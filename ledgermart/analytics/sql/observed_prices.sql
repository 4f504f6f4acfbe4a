-- The quotes with a usable price, and the return since the calendar day before.
SELECT q.coin_symbol, q.price_date, q.price_usd, q.price_usd::DOUBLE AS price,
       q.price_usd::DOUBLE / earlier.price_usd::DOUBLE - 1 AS daily_return
FROM stored_quotes q LEFT JOIN stored_quotes earlier
  ON earlier.coin_symbol = q.coin_symbol AND earlier.price_date = q.price_date - 1 AND earlier.price_usd > 0
WHERE q.price_usd > 0
