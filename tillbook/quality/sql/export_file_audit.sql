-- uses: export_records, text_readings
SELECT file_id, header_status, count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_malformed) AS malformed_records,
    count(*) FILTER (is_accepted) AS accepted_records,
    count(*) FILTER (is_blank) AS blank_records,
    min(as_date) AS first_date, max(as_date) AS last_date
FROM export_records LEFT JOIN text_readings ON text = txn_date
GROUP BY ALL
