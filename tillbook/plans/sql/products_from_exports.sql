-- uses: clean_inventory
-- The product ids of a run that starts from the raw exports.
SELECT product_id FROM clean_inventory WHERE length(product_id) <= 10
GROUP BY product_id
HAVING (length(max(product_name)) > 150 OR length(max(category)) > 50
    OR length(max(supplier)) > 100) IS NOT TRUE
