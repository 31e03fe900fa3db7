-- uses: sale_copies, export_records, text_readings
-- The distinct raw sales, which have no file, and the accepted export records in standard form.
SELECT file_id, line_no, received_at, is_blank, copies,
    transaction_id, day.as_date AS txn_date, upper(replace(store_id, 'ß', 'SS')) AS store_id,
    product_id, units.as_int AS quantity, price.as_price AS unit_price,
    IF(payment.as_label = 'Gcash', 'GCash', payment.as_label) AS payment_method,
    route.as_label AS channel, customer.as_label AS customer_type,
    coalesce(units.is_negative, false) AS flag_negative_quantity
FROM (FROM sale_copies UNION ALL BY NAME FROM export_records WHERE is_accepted) sale
LEFT JOIN text_readings day ON day.text = sale.txn_date
LEFT JOIN text_readings units ON units.text = sale.quantity
LEFT JOIN text_readings price ON price.text = sale.unit_price
LEFT JOIN text_readings payment ON payment.text = sale.payment_method
LEFT JOIN text_readings route ON route.text = sale.channel
LEFT JOIN text_readings customer ON customer.text = sale.customer_type
