-- uses: clean_sales, stores_from_exports, products_from_exports
WITH referenced AS (
    SELECT *,
        CASE WHEN store_id IS NULL OR store_id NOT IN (SELECT store_id FROM stores_from_exports)
                 THEN 'no_store'
             WHEN product_id IS NULL OR product_id NOT IN (FROM products_from_exports)
                 THEN 'no_product' END AS unknown
    FROM clean_sales
), endings AS (
    SELECT 1 AS stopped, CASE WHEN unknown IS NOT NULL THEN unknown
        WHEN transaction_id IS NULL OR txn_date IS NULL THEN 'missing_required'
        WHEN length(transaction_id) > 15 OR length(payment_method) > 20 OR length(channel) > 20
            OR length(customer_type) > 20 THEN 'too_wide'
        WHEN count_if(unknown IS NULL) OVER (PARTITION BY transaction_id) > 1 THEN 'repeated_id'
        WHEN flag_negative_quantity = 1 THEN 'flagged'
        WHEN quantity IS NULL OR unit_price IS NULL THEN 'incomplete'
        ELSE 'usable' END AS outcome
    FROM referenced
    UNION ALL SELECT copies, 'blank' FROM sale_copies WHERE is_blank
    UNION ALL SELECT copies - 1, 'duplicate' FROM sale_copies WHERE NOT is_blank
)
SELECT CAST(step AS INT) AS step, outcome, CAST(coalesce(sum(stopped), 0) AS BIGINT) AS row_count,
    row_count / (SELECT nullif(count(*), 0) FROM raw_sales) AS share_of_export
FROM unnest([
    'blank', 'duplicate', 'no_store', 'no_product', 'missing_required', 'too_wide', 'repeated_id',
    'flagged', 'incomplete', 'usable'
]) WITH ORDINALITY steps(outcome, step)
LEFT JOIN endings USING (outcome)
GROUP BY steps.step, outcome
