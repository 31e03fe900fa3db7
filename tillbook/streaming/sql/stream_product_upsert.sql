-- uses: clean_inventory
SELECT product_id, max(COLUMNS(* EXCLUDE product_id)), count(*) AS source_rows,
    count(DISTINCT clean_inventory) > 1 AS in_conflict
FROM clean_inventory WHERE product_id IS NOT NULL GROUP BY product_id
