-- uses: valued_sales
SELECT store_id, count(*) FILTER (flag_negative_quantity) AS flagged_sales,
    count(*) FILTER (flag_negative_quantity AND value IS NULL) AS unvalued_flagged_sales,
    CAST(coalesce(sum(value) FILTER (is_usable), 0) AS DECIMAL(31, 2)) AS reported_revenue,
    CAST(reported_revenue + coalesce(sum(value) FILTER (flag_negative_quantity), 0)
        AS DECIMAL(31, 2)) AS revenue_as_returns,
    CAST(reported_revenue + coalesce(sum(sign(quantity) * value) FILTER (flag_negative_quantity), 0)
        AS DECIMAL(31, 2)) AS revenue_as_entry_errors
FROM valued_sales GROUP BY store_id
