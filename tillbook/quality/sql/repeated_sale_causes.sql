-- uses: standard_sales
SELECT transaction_id, CAST(sum(copies) AS BIGINT) AS raw_rows, count(*) AS raw_versions,
    count(DISTINCT (txn_date, store_id, product_id, quantity, unit_price, payment_method, channel,
        customer_type)) AS standard_versions,
    CASE WHEN raw_versions = 1 THEN 'exact_copy' WHEN standard_versions = 1 THEN 'spelling_only'
         ELSE 'conflict' END AS cause
FROM standard_sales WHERE file_id IS NULL AND transaction_id IS NOT NULL
GROUP BY transaction_id HAVING raw_rows > 1
