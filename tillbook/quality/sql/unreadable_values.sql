-- uses: raw_spellings, text_readings
SELECT raw_spellings.* FROM raw_spellings JOIN text_readings ON text = raw_value
WHERE column_name = 'txn_date' AND as_date IS NULL
    OR column_name IN ('quantity', 'stock_on_hand', 'reorder_level') AND as_int IS NULL
    OR column_name IN ('unit_price', 'unit_cost') AND as_price IS NULL
