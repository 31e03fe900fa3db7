SELECT *, CASE WHEN quantity IS NULL AND unit_price IS NULL THEN 'both'
               WHEN quantity IS NULL THEN 'quantity'
               WHEN unit_price IS NULL THEN 'unit_price' END AS missing_field
FROM fact_sales WHERE missing_field IS NOT NULL
