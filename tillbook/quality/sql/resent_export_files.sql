-- uses: standard_sales
WITH sent AS (
    SELECT transaction_id, file_id, max(received_at) AS received_at,
        last((txn_date, store_id, product_id, quantity, unit_price, payment_method, channel,
            customer_type) ORDER BY line_no) AS sale
    FROM standard_sales WHERE file_id IS NOT NULL AND transaction_id IS NOT NULL
    GROUP BY transaction_id, file_id
), traced AS (
    SELECT *, first_value(file_id) OVER arrival AS earlier_file_id,
        first_value(sale) OVER arrival AS first_sale
    FROM sent WINDOW arrival AS (PARTITION BY transaction_id ORDER BY received_at, file_id)
)
SELECT file_id, earlier_file_id, count(*) AS resent_sales,
    count(*) FILTER (sale IS DISTINCT FROM first_sale) AS corrected_sales
FROM traced WHERE file_id <> earlier_file_id GROUP BY ALL
