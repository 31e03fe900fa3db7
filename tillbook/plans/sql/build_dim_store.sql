SELECT * FROM (
    SELECT * FROM (SELECT DISTINCT * FROM stg_store)
    QUALIFY count(*) OVER (PARTITION BY store_id) = 1
)
WHERE length(store_id) <= 10 AND length(store_name) <= 100
    AND (length(city) > 50 OR length(region) > 50) IS NOT TRUE
