-- uses: merge_exports_into_facts
-- Both the facts before the merge and those after it are totalled afresh.
WITH sales AS (
    SELECT *, CAST(quantity AS DECIMAL(20, 0)) * unit_price AS value
    FROM (FROM merge_exports_into_facts UNION ALL SELECT *, 'before' FROM fact_sales)
    WHERE value IS NOT NULL AND NOT flag_negative_quantity
), placed AS (
    SELECT 'store' AS breakdown, store_name AS group_name, city, change_type, value
    FROM sales JOIN dim_store USING (store_id)
    UNION ALL SELECT 'category', category, NULL, change_type, value
    FROM sales JOIN dim_product USING (product_id)
    UNION ALL SELECT 'channel', channel, NULL, change_type, value FROM sales
), totals AS (
    SELECT breakdown, group_name, city,
        count(*) FILTER (change_type = 'before') AS previous_count,
        count(*) FILTER (change_type <> 'before') AS transaction_count,
        sum(IF(change_type = 'before', value, 0)) AS earlier,
        sum(IF(change_type = 'inserted', value, 0)) AS added,
        sum(IF(change_type <> 'before', value, 0)) AS later
    FROM placed GROUP BY ALL
)
SELECT breakdown, group_name, city, previous_count, earlier::DECIMAL(31, 2) AS previous_revenue,
    added::DECIMAL(31, 2) AS new_revenue,
    (later - added - earlier)::DECIMAL(31, 2) AS restated_revenue,
    transaction_count, later::DECIMAL(31, 2) AS gross_revenue
FROM totals
