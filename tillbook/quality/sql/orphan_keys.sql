-- uses: sale_texts, clean_stores, inventory_texts
SELECT 'store_id' AS key_column, store_id AS key_value, count(*) AS sale_rows
FROM (SELECT upper(replace(store_id, 'ß', 'SS')) AS store_id FROM sale_texts)
ANTI JOIN clean_stores USING (store_id)
WHERE store_id IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'product_id', product_id, count(*)
FROM sale_texts ANTI JOIN inventory_texts USING (product_id)
WHERE product_id IS NOT NULL GROUP BY ALL
