WITH calendar AS (
    SELECT store_id, CAST(unnest(
        generate_series(DATE '2025-06-01', DATE '2025-10-31', INTERVAL 1 DAY)) AS DATE) AS txn_date
    FROM dim_store
), silent AS (
    SELECT *, txn_date - CAST(row_number() OVER (PARTITION BY store_id ORDER BY txn_date) AS INT)
        AS run
    FROM calendar ANTI JOIN fact_sales USING (store_id, txn_date)
)
SELECT store_id, min(txn_date) AS gap_start, max(txn_date) AS gap_end,
    CAST(count(*) AS INT) AS gap_days
FROM silent GROUP BY store_id, run HAVING gap_days >= 3
