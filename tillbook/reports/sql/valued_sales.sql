-- The facts with their value, which is null for an incomplete sale.
SELECT *, CAST(quantity * CAST(unit_price AS DECIMAL(21, 2)) AS DECIMAL(21, 2)) AS value,
    value IS NOT NULL AND flag_negative_quantity IS FALSE AS is_usable,
    CAST(date_trunc('month', txn_date) AS DATE) AS month_start
FROM fact_sales
