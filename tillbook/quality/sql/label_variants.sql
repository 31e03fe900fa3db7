-- uses: raw_spellings, text_readings
SELECT column_name, raw_value,
    CASE WHEN column_name = 'store_id' THEN upper(replace(raw_value, 'ß', 'SS'))
         WHEN column_name = 'payment_method' AND as_label = 'Gcash' THEN 'GCash'
         ELSE as_label END AS clean_value,
    row_count, count(*) OVER (PARTITION BY column_name, clean_value) AS spellings
FROM raw_spellings LEFT JOIN text_readings ON text = raw_value
WHERE column_name IN ('category', 'store_id', 'payment_method', 'channel', 'customer_type')
