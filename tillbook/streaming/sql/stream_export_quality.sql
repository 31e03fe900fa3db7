-- uses: export_records, standard_sales
SELECT CAST(line.received_at AS DATE) AS received_date, count(*) AS records,
    count(*) FILTER (NOT line.is_accepted) AS rejected_records,
    count(*) FILTER (sale.is_blank) AS blank_records,
    count(*) FILTER (NOT sale.is_blank AND sale.txn_date IS NULL) AS undated_records,
    count(*) FILTER (NOT sale.is_blank AND (sale.quantity IS NULL OR sale.unit_price IS NULL))
        AS incomplete_records,
    count(*) FILTER (sale.flag_negative_quantity) AS flagged_records,
    count(*) FILTER (CAST(line.received_at AS DATE) - sale.txn_date > 7) AS late_records
FROM export_records line LEFT JOIN standard_sales sale USING (file_id, line_no)
WHERE line.is_record GROUP BY 1
