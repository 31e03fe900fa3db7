-- uses: valued_sales
SELECT staged.transaction_id, concat_ws(',',
        IF(staged.txn_date IS DISTINCT FROM fact.txn_date, 'txn_date', NULL),
        IF(staged.store_id IS DISTINCT FROM fact.store_id, 'store_id', NULL),
        IF(staged.product_id IS DISTINCT FROM fact.product_id, 'product_id', NULL),
        IF(staged.quantity IS DISTINCT FROM fact.quantity, 'quantity', NULL),
        IF(staged.unit_price IS DISTINCT FROM fact.unit_price, 'unit_price', NULL),
        IF(staged.payment_method IS DISTINCT FROM fact.payment_method, 'payment_method', NULL),
        IF(staged.channel IS DISTINCT FROM fact.channel, 'channel', NULL),
        IF(staged.customer_type IS DISTINCT FROM fact.customer_type, 'customer_type', NULL),
        IF(staged.flag_negative_quantity IS DISTINCT FROM fact.flag_negative_quantity,
            'flag_negative_quantity', NULL)
    ) AS changed_columns,
    CASE WHEN is_usable THEN value END AS stored_revenue,
    CAST(CASE WHEN NOT staged.flag_negative_quantity
        THEN staged.quantity * CAST(staged.unit_price AS DECIMAL(21, 2)) END AS DECIMAL(21, 2))
        AS staged_revenue
FROM stg_sales staged JOIN valued_sales fact USING (transaction_id)
WHERE changed_columns <> ''
