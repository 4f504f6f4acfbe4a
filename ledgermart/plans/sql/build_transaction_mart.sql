-- needs: stg_transactions
SELECT tx_hash, coin_symbol, block_id, tx_timestamp_utc, tx_date, year(in_calendar)::INT AS tx_year,
       month(in_calendar)::INT AS tx_month, day(in_calendar)::INT AS tx_day_of_month, fee_usd, output_total_usd,
       input_count, output_count, tx_size_bytes, is_coinbase
FROM (
    SELECT *, CASE WHEN tx_date BETWEEN '2010-01-01' AND '2029-01-31' THEN tx_date END AS in_calendar
    FROM stg_transactions
)
