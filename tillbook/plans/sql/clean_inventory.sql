-- uses: inventory_texts, text_readings
SELECT product_id, product_name, label.as_label AS category, stock.as_int AS stock_on_hand,
    level.as_int AS reorder_level, cost.as_price AS unit_cost, supplier
FROM inventory_texts product
LEFT JOIN text_readings label ON label.text = product.category
LEFT JOIN text_readings stock ON stock.text = product.stock_on_hand
LEFT JOIN text_readings level ON level.text = product.reorder_level
LEFT JOIN text_readings cost ON cost.text = product.unit_cost
