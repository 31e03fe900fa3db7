-- uses: split_lines, text_readings
-- Each record of the clean files with the readings of its fields, and why it can't load.
WITH cells AS (
    SELECT file_id, line_no, unnest(fields) AS text, generate_subscripts(fields, 1) AS place
    FROM split_lines WHERE origin = 'load'
), readings AS (
    SELECT file_id, line_no, list({
        'text': nullif(text, ''),
        'as_date': CASE WHEN date_form = 'iso' THEN as_date END,
        'as_int': as_int,
        'as_price': as_price,
        'as_flag': CASE text WHEN '0' THEN false WHEN '1' THEN true END
    } ORDER BY place) AS f
    FROM cells JOIN text_readings USING (text)
    GROUP BY file_id, line_no
), checked AS (
    SELECT file_id, line_no, target_table, line_text, f,
        CASE target_table WHEN 'stg_store' THEN 4 WHEN 'stg_product' THEN 7 WHEN 'stg_sales' THEN 10
        END AS width,
        CASE WHEN len(f) IS DISTINCT FROM width THEN NULL
             WHEN target_table = 'stg_product' THEN CASE
                 WHEN f[4].text IS NOT NULL AND f[4].as_int IS NULL THEN 'stock_on_hand'
                 WHEN f[5].text IS NOT NULL AND f[5].as_int IS NULL THEN 'reorder_level'
                 WHEN f[6].text IS NOT NULL AND f[6].as_price IS NULL THEN 'unit_cost' END
             WHEN target_table = 'stg_sales' THEN CASE
                 WHEN f[2].text IS NOT NULL AND f[2].as_date IS NULL THEN 'txn_date'
                 WHEN f[5].text IS NOT NULL AND f[5].as_int IS NULL THEN 'quantity'
                 WHEN f[6].text IS NOT NULL AND f[6].as_price IS NULL THEN 'unit_price'
                 WHEN f[10].text IS NOT NULL AND f[10].as_flag IS NULL THEN 'flag_negative_quantity'
             END
        END AS column_name
    FROM split_lines LEFT JOIN readings USING (file_id, line_no)
    WHERE origin = 'load' AND is_record
)
SELECT *, CASE WHEN width IS NULL THEN 'unknown_target'
               WHEN len(f) IS DISTINCT FROM width THEN 'malformed'
               WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
FROM checked
