-- uses: valued_sales
SELECT CAST(grouping(month_start, store_id, category, channel) AS INT) AS slice_mask,
    month_start, store_id, category, channel,
    count(*) AS all_transactions, count(*) FILTER (is_usable) AS usable_transactions,
    count(*) FILTER (value IS NULL) AS incomplete_transactions,
    count(*) FILTER (flag_negative_quantity) AS flagged_transactions,
    CAST(coalesce(sum(value) FILTER (is_usable), 0) AS DECIMAL(31, 2)) AS gross_revenue
FROM valued_sales LEFT JOIN dim_product USING (product_id)
GROUP BY CUBE (month_start, store_id, category, channel) HAVING count(*) > 0
