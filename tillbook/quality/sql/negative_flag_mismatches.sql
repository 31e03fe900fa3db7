SELECT transaction_id, store_id, quantity, flag_negative_quantity,
    CASE WHEN flag_negative_quantity IS NULL THEN 'flag_null'
         WHEN NOT flag_negative_quantity AND quantity < 0 THEN 'flag_lost'
         WHEN flag_negative_quantity AND coalesce(quantity, 1) > 0 THEN 'flag_unfounded'
    END AS problem
FROM stg_sales WHERE problem IS NOT NULL
