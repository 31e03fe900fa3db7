-- uses: clean_stores, clean_inventory, clean_sales, duplicate_product_rows, orphan_keys
SELECT dataset, measure, CAST(coalesce(total, 0) AS BIGINT) AS total
FROM (VALUES
    ('stores', 'raw_rows', (SELECT count(*) FROM raw_stores)),
    ('stores', 'clean_rows', (SELECT count(*) FROM clean_stores)),
    ('inventory', 'raw_rows', (SELECT count(*) FROM raw_inventory)),
    ('inventory', 'clean_rows', (SELECT count(*) FROM clean_inventory)),
    ('inventory', 'repeated_id_rows', (SELECT count(*) FROM duplicate_product_rows)),
    ('inventory', 'missing_stock', (SELECT count_if(stock_on_hand IS NULL) FROM clean_inventory)),
    ('sales', 'raw_rows', (SELECT count(*) FROM raw_sales)),
    ('sales', 'blank_rows', (SELECT sum(copies) FROM sale_copies WHERE is_blank)),
    ('sales', 'duplicate_rows', (SELECT sum(copies - 1) FROM sale_copies WHERE NOT is_blank)),
    ('sales', 'clean_rows', (SELECT count(*) FROM clean_sales)),
    ('sales', 'unparsed_dates', (SELECT count_if(txn_date IS NULL) FROM clean_sales)),
    ('sales', 'negative_quantity', (SELECT sum(flag_negative_quantity) FROM clean_sales)),
    ('sales', 'missing_quantity', (SELECT count_if(quantity IS NULL) FROM clean_sales)),
    ('sales', 'missing_price', (SELECT count_if(unit_price IS NULL) FROM clean_sales)),
    ('sales', 'missing_customer_type', (SELECT count_if(customer_type IS NULL) FROM clean_sales)),
    ('sales', 'orphan_store_ids', (SELECT count_if(key_column = 'store_id') FROM orphan_keys)),
    ('sales', 'orphan_product_ids', (SELECT count_if(key_column = 'product_id') FROM orphan_keys))
) audit_log(dataset, measure, total)
