-- uses: split_lines, missing_markers
-- Each raw sales line with the state of its header and, if it is accepted, its fields by name.
WITH headers AS (
    SELECT file_id, fields AS names,
        ['transaction_id', 'date', 'store_id', 'product_id', 'quantity', 'unit_price',
         'payment_method', 'channel', 'customer_type'] AS expected,
        CASE WHEN names = expected THEN 'standard'
             WHEN list_sort(names) = list_sort(expected) THEN 'reordered' END AS status
    FROM split_lines WHERE origin = 'export' AND line_no = 1
), judged AS (
    SELECT file_id, line_no, received_at, is_record, names,
        coalesce(status, 'invalid') AS header_status,
        is_record AND len(fields) IS DISTINCT FROM 9 AS is_malformed,
        is_record AND NOT is_malformed AND status IS NOT NULL AS is_accepted,
        (SELECT list(marker) FROM missing_markers) AS markers,
        CASE WHEN is_accepted THEN fields END AS accepted_fields
    FROM split_lines LEFT JOIN headers USING (file_id)
    WHERE origin = 'export'
), nulled AS (
    SELECT *, [IF(field IN markers, NULL, field) FOR field IN accepted_fields] AS texts FROM judged
)
SELECT file_id, line_no, received_at, header_status, is_record, is_malformed, is_accepted,
    is_accepted AND list_count(texts) = 0 AS is_blank,
    texts[list_position(names, 'transaction_id')] AS transaction_id,
    texts[list_position(names, 'date')] AS txn_date,
    texts[list_position(names, 'store_id')] AS store_id,
    texts[list_position(names, 'product_id')] AS product_id,
    texts[list_position(names, 'quantity')] AS quantity,
    texts[list_position(names, 'unit_price')] AS unit_price,
    texts[list_position(names, 'payment_method')] AS payment_method,
    texts[list_position(names, 'channel')] AS channel,
    texts[list_position(names, 'customer_type')] AS customer_type
FROM nulled
