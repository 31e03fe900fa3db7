-- uses: usable_sales
-- The groups of every revenue breakdown, each under up to two keys.
WITH members AS (
    SELECT 'store' AS breakdown, store_name AS first_key, city AS second_key, value
    FROM usable_sales JOIN dim_store USING (store_id)
    UNION ALL SELECT 'region', region, NULL, value FROM usable_sales JOIN dim_store USING (store_id)
    UNION ALL SELECT 'category', category, NULL, value
    FROM usable_sales JOIN dim_product USING (product_id)
    UNION ALL SELECT 'channel', channel, NULL, value FROM usable_sales
    UNION ALL SELECT 'channel_category', channel, category, value
    FROM usable_sales JOIN dim_product USING (product_id)
    UNION ALL SELECT 'month_customer', CAST(month_start AS VARCHAR), customer_type, value
    FROM usable_sales
)
SELECT breakdown, first_key, second_key, count(*) AS transaction_count,
    CAST(sum(value) AS DECIMAL(31, 2)) AS gross_revenue,
    -- Rounding to six decimals and then to two moves up from 0.49995 of a cent.
    CAST(sign(gross_revenue) * 0.01 * (
        (CAST(abs(gross_revenue) * 100 AS HUGEINT) * 100000 // transaction_count + 50005) // 100000
    ) AS DECIMAL(22, 2)) AS avg_transaction_value
FROM members GROUP BY breakdown, first_key, second_key
