SELECT product_id,
    count(*) FILTER (stock_on_hand IS NOT NULL AND reorder_level IS NOT NULL) AS comparable_rows,
    count(*) FILTER (stock_on_hand <= reorder_level) AS low_rows,
    min(stock_on_hand) AS min_stock, max(stock_on_hand) AS max_stock,
    (max_stock <= max(reorder_level)) IS TRUE AS low_by_placeholder,
    IF(comparable_rows > 0 AND low_rows = comparable_rows, 'confirmed', 'provisional') AS status
FROM stg_product WHERE product_id IS NOT NULL
GROUP BY product_id HAVING low_rows > 0 OR low_by_placeholder
