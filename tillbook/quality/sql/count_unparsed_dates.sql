-- uses: text_readings
SELECT count(*) - count(as_date) AS unparsed_dates
FROM raw_sales LEFT JOIN text_readings ON text = txn_date
