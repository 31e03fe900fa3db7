-- uses: standard_sales
SELECT * EXCLUDE (file_id, line_no, received_at, is_blank, copies)
    REPLACE (CAST(flag_negative_quantity AS INT) AS flag_negative_quantity)
FROM standard_sales WHERE file_id IS NULL AND NOT is_blank
