-- uses: revenue_groups
SELECT *, grouped_sales = expected_sales AND grouped_revenue = expected_revenue AS balanced
FROM (
    SELECT breakdown, count(transaction_count) AS group_count,
        CAST(coalesce(sum(transaction_count), 0) AS BIGINT) AS grouped_sales,
        CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(31, 2)) AS grouped_revenue,
        (SELECT count(*) FROM usable_sales) AS expected_sales,
        (SELECT CAST(coalesce(sum(value), 0) AS DECIMAL(31, 2)) FROM usable_sales)
            AS expected_revenue,
        CAST(coalesce(sum(transaction_count)
            FILTER (first_key IS NULL OR breakdown = 'store' AND second_key IS NULL), 0) AS BIGINT)
            AS null_key_sales
    FROM (SELECT unnest(['store', 'region', 'category', 'channel']) AS breakdown)
    LEFT JOIN revenue_groups USING (breakdown)
    GROUP BY breakdown
)
