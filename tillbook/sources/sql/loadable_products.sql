-- uses: load_records
SELECT f[1].text AS product_id, f[2].text AS product_name, f[3].text AS category,
    f[4].as_int AS stock_on_hand, f[5].as_int AS reorder_level, f[6].as_price AS unit_cost,
    f[7].text AS supplier
FROM load_records WHERE target_table = 'stg_product' AND reason IS NULL
