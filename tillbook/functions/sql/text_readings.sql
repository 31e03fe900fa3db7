-- uses: split_lines
-- Every text of the exports and files, read as a date, a number and a label.
WITH texts AS (
    SELECT unnest([txn_date, quantity, unit_price, payment_method, channel, customer_type]) AS text
    FROM raw_sales
    UNION SELECT unnest([category, stock_on_hand, reorder_level, unit_cost]) FROM raw_inventory
    UNION SELECT unnest(fields) FROM split_lines
), parts AS (
    SELECT text,
        CASE WHEN regexp_matches(text, '0000') THEN NULL
             WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN 'iso'
             WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN 'slash'
             WHEN regexp_full_match(text, '\d\d?-[A-Za-z]{3}-\d{4}') THEN 'month_name'
        END AS date_shape,
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN regexp_extract(text, ' *([+-]?)(\d*)\.?(\d*)[eE]?(\S*)',
                 ['sign', 'whole', 'fraction', 'exponent'])
        END AS number,
        regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped
    FROM texts
), placed AS (
    SELECT *, ltrim(number.whole || number.fraction, '0') AS digits,
        length(digits) - length(number.fraction)
            + coalesce(TRY_CAST(number.exponent AS DOUBLE), 0) + 3 AS digits_to_thousandths
    FROM parts
), truncated AS (
    -- Cutting the digits off after three decimals leaves rounding to two or none exact.
    SELECT *, IF(number.sign = '-', -0.001, 0.001) * CAST(
        '0' || rpad(digits, CAST(least(greatest(digits_to_thousandths, 0), 25) AS INT), '0')
        AS DECIMAL(30, 0)) AS amount
    FROM placed
)
SELECT text,
    CAST(CASE date_shape WHEN 'iso' THEN try_strptime(text, '%Y-%m-%d')
                         WHEN 'slash' THEN try_strptime(text, '%m/%d/%Y')
                         WHEN 'month_name' THEN try_strptime(text, '%d-%b-%Y')
         END AS DATE) AS as_date,
    CASE WHEN as_date IS NOT NULL THEN date_shape END AS date_form,
    TRY_CAST(round(amount, 0) AS INT) AS as_int,
    TRY_CAST(round(amount, 2) AS DECIMAL(10, 2)) AS as_price,
    coalesce(as_int IS NOT NULL AND number.sign = '-' AND digits <> '', false) AS is_negative,
    nullif(array_to_string([
        IF(place > 1 AND regexp_matches(stripped[place - 1], '[\p{Lu}\p{Ll}\p{Lt}]'),
           lower(stripped[place]), upper(stripped[place]))
        FOR place IN generate_series(1, length(stripped))
    ], ''), '') AS as_label
FROM truncated
