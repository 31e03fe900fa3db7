-- uses: revenue_groups
SELECT * RENAME (first_key AS group_name, second_key AS city),
    gross_revenue / nullif(sum(gross_revenue) OVER (PARTITION BY breakdown), 0) AS revenue_share,
    CAST(rank() OVER (PARTITION BY breakdown ORDER BY gross_revenue DESC) AS INT) AS revenue_rank,
    CAST(rank() OVER (PARTITION BY breakdown ORDER BY transaction_count DESC) AS INT) AS volume_rank
FROM revenue_groups WHERE breakdown IN ('store', 'category', 'channel')
