-- uses: clean_inventory
SELECT product_id, product_name, category, stock_on_hand,
    count(*) OVER (PARTITION BY product_id) AS id_rows
FROM clean_inventory QUALIFY id_rows > 1
