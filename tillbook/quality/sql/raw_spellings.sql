-- uses: sale_texts, inventory_texts
-- Each non-missing text of each column of the sales and inventory exports, with its rows.
SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM (
    SELECT 'raw_sales' AS table_name, *
    FROM (UNPIVOT sale_texts ON COLUMNS(*) INTO NAME column_name VALUE raw_value)
    UNION ALL SELECT 'raw_inventory', *
    FROM (UNPIVOT inventory_texts ON COLUMNS(*) INTO NAME column_name VALUE raw_value)
)
GROUP BY ALL
