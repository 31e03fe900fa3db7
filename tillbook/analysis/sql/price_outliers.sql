WITH usual AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
    FROM fact_sales WHERE unit_price > 0 GROUP BY product_id
)
SELECT transaction_id, product_id, unit_price, usual_price,
    CASE WHEN unit_price <= 0 THEN 'not_positive' WHEN unit_price >= 5 * usual_price THEN 'too_high'
         WHEN 5 * unit_price <= usual_price THEN 'too_low' END AS problem
FROM fact_sales LEFT JOIN usual USING (product_id) WHERE problem IS NOT NULL
