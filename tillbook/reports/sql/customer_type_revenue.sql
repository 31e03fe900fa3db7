-- uses: revenue_groups
WITH months AS (
    SELECT TRY_CAST(first_key AS DATE) AS month_start, second_key AS customer_type,
        * EXCLUDE (breakdown, first_key, second_key)
    FROM revenue_groups WHERE breakdown = 'month_customer'
)
SELECT this.*,
    this.gross_revenue / nullif(sum(this.gross_revenue) OVER (PARTITION BY this.month_start), 0)
        AS share_of_month,
    earlier.gross_revenue AS previous_month_revenue
FROM months this LEFT JOIN months earlier
    ON earlier.month_start = this.month_start - INTERVAL 1 MONTH
    AND earlier.customer_type IS NOT DISTINCT FROM this.customer_type
