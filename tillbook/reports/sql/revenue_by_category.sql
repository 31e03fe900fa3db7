-- uses: revenue_groups
SELECT first_key AS category, transaction_count, gross_revenue
FROM revenue_groups WHERE breakdown = 'category' ORDER BY gross_revenue DESC
