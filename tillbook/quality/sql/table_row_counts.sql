UNPIVOT (SELECT
    (SELECT count(*) FROM stg_store) AS stg_store,
    (SELECT count(*) FROM stg_product) AS stg_product,
    (SELECT count(*) FROM stg_sales) AS stg_sales,
    (SELECT count(*) FROM dim_store) AS dim_store,
    (SELECT count(*) FROM dim_product) AS dim_product,
    (SELECT count(*) FROM fact_sales) AS fact_sales
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
