-- uses: valued_sales
SELECT store_id, month_start, count(*) AS transaction_count,
    count(*) - count(quantity) AS missing_quantity, count(*) - count(unit_price) AS missing_price,
    count(*) FILTER (quantity IS NULL AND unit_price IS NULL) AS missing_both,
    count(*) - count(customer_type) AS missing_customer_type,
    count(*) - count(value) AS incomplete_sales, incomplete_sales / count(*) AS incomplete_share
FROM valued_sales GROUP BY store_id, month_start
