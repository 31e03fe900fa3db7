-- uses: load_records
SELECT file_id, line_no, target_table, reason, column_name, line_text
FROM load_records WHERE reason IS NOT NULL
