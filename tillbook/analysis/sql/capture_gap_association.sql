-- uses: valued_sales
WITH factors AS (
    SELECT ['store_id', 'payment_method', 'channel', 'customer_type', 'weekday'] AS names
), observed AS (
    SELECT factor, level, count(*) AS sales, count(*) - count(value) AS gaps
    FROM (
        SELECT unnest((SELECT names FROM factors)) AS factor, value,
            unnest([store_id, payment_method, channel, customer_type, dayname(txn_date)]) AS level
        FROM valued_sales
    ) GROUP BY factor, level
), expected AS (
    SELECT *, sales * (SELECT 1 - count(value) / count(*) FROM valued_sales) AS by_chance
    FROM observed
), tested AS (
    SELECT factor, count(sales) AS level_count, sum(sales) AS all_sales,
        CASE WHEN level_count > 1 AND sum(gaps) BETWEEN 1 AND all_sales - 1 THEN sum(
            (gaps - by_chance) ** 2 / nullif(by_chance, 0)
            + (gaps - by_chance) ** 2 / nullif(sales - by_chance, 0)) END AS chi_square
    FROM (SELECT unnest(names) AS factor FROM factors) LEFT JOIN expected USING (factor)
    GROUP BY factor
)
SELECT factor, level_count, chi_square,
    CASE WHEN chi_square IS NOT NULL THEN level_count - 1 END AS degrees_of_freedom,
    sqrt(chi_square / all_sales) AS cramers_v
FROM tested
