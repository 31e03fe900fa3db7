-- uses: revenue_groups
SELECT first_key AS channel, transaction_count, gross_revenue
FROM revenue_groups WHERE breakdown = 'channel'
