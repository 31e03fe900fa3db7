-- uses: revenue_by_store, revenue_by_category, revenue_by_channel
-- uses: negative_quantity_review, low_stock, count_unusable
SELECT report_name, report_rows, CAST(sales_covered AS BIGINT) AS sales_covered,
    CAST(gross_revenue AS DECIMAL(31, 2)) AS gross_revenue
FROM (
    SELECT 'revenue_by_store', count(*), coalesce(sum(transaction_count), 0),
        coalesce(sum(gross_revenue), 0) FROM revenue_by_store
    UNION ALL SELECT 'revenue_by_category', count(*), coalesce(sum(transaction_count), 0),
        coalesce(sum(gross_revenue), 0) FROM revenue_by_category
    UNION ALL SELECT 'revenue_by_channel', count(*), coalesce(sum(transaction_count), 0),
        coalesce(sum(gross_revenue), 0) FROM revenue_by_channel
    UNION ALL SELECT 'negative_quantity_review', count(*), count(*), NULL
        FROM negative_quantity_review
    UNION ALL SELECT 'low_stock', count(*), NULL, NULL FROM low_stock
    UNION ALL SELECT 'count_unusable', 1, unusable_rows, NULL FROM count_unusable
) manifest(report_name, report_rows, sales_covered, gross_revenue)
