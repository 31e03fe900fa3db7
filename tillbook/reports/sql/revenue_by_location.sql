-- uses: usable_sales
SELECT CASE grouping(region, city, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city'
        WHEN 3 THEN 'region' ELSE 'chain' END AS location_level,
    region, city, store_id, count(DISTINCT store_id) AS selling_stores,
    count(*) AS transaction_count, CAST(sum(value) AS DECIMAL(31, 2)) AS gross_revenue
FROM usable_sales JOIN dim_store USING (store_id)
GROUP BY ROLLUP (region, city, store_id) HAVING count(*) > 0
