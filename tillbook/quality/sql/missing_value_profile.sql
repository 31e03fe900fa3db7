-- uses: clean_stores, clean_inventory, clean_sales
WITH gaps AS (
    SELECT 'raw_stores' AS table_name, true AS is_raw, COLUMNS(*) IS NULL FROM store_texts
    UNION ALL BY NAME
    SELECT 'raw_stores' AS table_name, false AS is_raw, COLUMNS(*) IS NULL FROM clean_stores
    UNION ALL BY NAME
    SELECT 'raw_inventory' AS table_name, true AS is_raw, COLUMNS(*) IS NULL FROM inventory_texts
    UNION ALL BY NAME
    SELECT 'raw_inventory' AS table_name, false AS is_raw, COLUMNS(*) IS NULL FROM clean_inventory
    UNION ALL BY NAME
    SELECT 'raw_sales' AS table_name, true AS is_raw, COLUMNS(*) IS NULL FROM sale_texts
    UNION ALL BY NAME
    SELECT 'raw_sales' AS table_name, false AS is_raw, COLUMNS(*) IS NULL FROM clean_sales
), cells AS (
    UNPIVOT gaps ON COLUMNS(* EXCLUDE (table_name, is_raw)) INTO NAME column_name VALUE is_missing
), profiled AS (
    SELECT 'raw_stores' AS table_name, column_name FROM (DESCRIBE raw_stores)
    UNION ALL SELECT 'raw_inventory', column_name FROM (DESCRIBE raw_inventory)
    UNION ALL SELECT 'raw_sales', column_name FROM (DESCRIBE raw_sales)
)
SELECT table_name, column_name,
    count(*) FILTER (is_raw) AS raw_rows,
    count(*) FILTER (is_raw AND is_missing) AS raw_missing,
    count(*) FILTER (NOT is_raw) AS clean_rows,
    count(*) FILTER (NOT is_raw AND is_missing) AS clean_missing,
    clean_missing / nullif(clean_rows, 0) AS clean_missing_share
FROM profiled LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
