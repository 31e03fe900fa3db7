SELECT undone.transaction_id, count(sale.transaction_id) AS candidate_sales,
    first(sale.transaction_id ORDER BY sale.txn_date DESC, sale.transaction_id DESC)
        AS matched_transaction_id,
    CAST(min(undone.txn_date - sale.txn_date) AS INT) AS days_between
FROM fact_sales undone LEFT JOIN fact_sales sale
    ON sale.store_id = undone.store_id AND sale.product_id = undone.product_id
    AND sale.unit_price = undone.unit_price AND NOT sale.flag_negative_quantity
    AND sale.quantity >= -CAST(undone.quantity AS BIGINT)
    AND undone.txn_date - sale.txn_date BETWEEN 0 AND 30
WHERE undone.flag_negative_quantity AND undone.quantity < 0
GROUP BY undone.transaction_id
