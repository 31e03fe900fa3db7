-- uses: valued_sales
SELECT count(*) AS all_transactions, count(*) FILTER (is_usable) AS usable_transactions,
    count(*) FILTER (value IS NULL) AS incomplete_transactions,
    count(*) FILTER (flag_negative_quantity) AS flagged_transactions,
    CAST(coalesce(sum(value) FILTER (is_usable), 0) AS DECIMAL(31, 2)) AS gross_revenue,
    incomplete_transactions / nullif(all_transactions, 0) AS incomplete_share
FROM valued_sales
