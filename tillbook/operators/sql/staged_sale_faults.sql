-- Each staged sale with what it gets wrong all by itself.
SELECT *, CASE WHEN transaction_id IS NULL OR txn_date IS NULL THEN 'missing_required'
               WHEN length(transaction_id) > 15 OR length(store_id) > 10 OR length(product_id) > 10
                   OR length(payment_method) > 20 OR length(channel) > 20
                   OR length(customer_type) > 20 THEN 'too_wide' END AS fault
FROM stg_sales
