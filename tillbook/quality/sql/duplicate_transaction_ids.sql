SELECT transaction_id, count(*) AS row_count FROM stg_sales GROUP BY ALL HAVING row_count > 1
