-- uses: revenue_groups
SELECT first_key AS channel, second_key AS category, * EXCLUDE (breakdown, first_key, second_key),
    gross_revenue / nullif(sum(gross_revenue) OVER (PARTITION BY channel), 0) AS share_of_channel,
    gross_revenue / nullif(sum(gross_revenue) OVER (PARTITION BY category), 0) AS share_of_category
FROM revenue_groups WHERE breakdown = 'channel_category'
