SELECT min(txn_date) AS first_date, max(txn_date) AS last_date FROM stg_sales
