UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM stg_sales)
ON COLUMNS(*) INTO NAME column_name VALUE missing_rows
