-- uses: valued_sales
SELECT txn_date, store_id, store_name, count(*) AS all_transactions,
    count(*) FILTER (is_usable) AS usable_transactions,
    CAST(coalesce(sum(value) FILTER (is_usable), 0) AS DECIMAL(31, 2)) AS gross_revenue
FROM valued_sales LEFT JOIN dim_store USING (store_id) GROUP BY ALL
