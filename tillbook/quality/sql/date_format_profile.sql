-- uses: sale_texts, text_readings
SELECT IF(txn_date IS NULL, 'missing', coalesce(date_form, 'unreadable')) AS date_form,
    count(*) AS row_count, min(as_date) AS first_date, max(as_date) AS last_date,
    count(*) FILTER (date_form = 'slash' AND day(as_date) <= 12 AND day(as_date) <> month(as_date))
        AS ambiguous_rows
FROM sale_texts LEFT JOIN text_readings ON text = txn_date
GROUP BY 1
