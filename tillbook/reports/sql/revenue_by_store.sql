-- uses: revenue_groups
SELECT first_key AS store_name, second_key AS city, * EXCLUDE (breakdown, first_key, second_key)
FROM revenue_groups WHERE breakdown = 'store' ORDER BY gross_revenue DESC
