-- uses: split_lines, missing_markers, text_readings
WITH headers AS (
    SELECT file_id, fields AS names,
        ['transaction_id', 'date', 'store_id', 'product_id', 'quantity', 'unit_price',
         'payment_method', 'channel', 'customer_type'] AS expected
    FROM split_lines
    WHERE origin = 'export' AND line_no = 1 AND list_sort(names) = list_sort(expected)
), records AS (
    SELECT file_id, line_no, len(fields) AS width,
        CASE WHEN names IS NULL THEN 'bad_header'
             WHEN fields IS NULL OR width > 9 THEN 'malformed' END AS fault,
        [fields[list_position(names, name)] FOR name IN expected] AS in_order,
        (SELECT list(marker) FROM missing_markers) AS markers
    FROM split_lines LEFT JOIN headers USING (file_id)
    WHERE origin = 'export' AND is_record
), nulled AS (
    SELECT *, [IF(field IN markers, NULL, field) FOR field IN in_order] AS t FROM records
), judged AS (
    SELECT *, fault IS NULL AND width < 9 AS padded,
        coalesce(fault, CASE
            WHEN list_count(t) = 0 THEN 'blank'
            WHEN row_number() OVER (PARTITION BY fault, t ORDER BY file_id, line_no) > 1
                THEN 'duplicate'
            ELSE 'staged' END) AS outcome
    FROM nulled
), staged AS (
    SELECT file_id, line_no, t[1] AS transaction_id, day.as_date AS txn_date,
        upper(replace(t[3], 'ß', 'SS')) AS store_id, t[4] AS product_id,
        units.as_int AS quantity, price.as_price AS unit_price,
        IF(payment.as_label = 'Gcash', 'GCash', payment.as_label) AS payment_method,
        route.as_label AS channel, customer.as_label AS customer_type,
        coalesce(units.is_negative, false) AS flag_negative_quantity
    FROM judged
    LEFT JOIN text_readings day ON day.text = t[2]
    LEFT JOIN text_readings units ON units.text = t[5]
    LEFT JOIN text_readings price ON price.text = t[6]
    LEFT JOIN text_readings payment ON payment.text = t[7]
    LEFT JOIN text_readings route ON route.text = t[8]
    LEFT JOIN text_readings customer ON customer.text = t[9]
    WHERE outcome = 'staged'
)
SELECT file_id, line_no, outcome, padded, staged.* EXCLUDE (file_id, line_no)
FROM judged LEFT JOIN staged USING (file_id, line_no)
