-- uses: load_records
SELECT f[1].text AS transaction_id, f[2].as_date AS txn_date, f[3].text AS store_id,
    f[4].text AS product_id, f[5].as_int AS quantity, f[6].as_price AS unit_price,
    f[7].text AS payment_method, f[8].text AS channel, f[9].text AS customer_type,
    f[10].as_flag AS flag_negative_quantity
FROM load_records WHERE target_table = 'stg_sales' AND reason IS NULL
