SELECT * EXCLUDE (category, unit_cost, supplier)
FROM dim_product WHERE stock_on_hand <= reorder_level ORDER BY stock_on_hand, product_id
