-- uses: export_records
SELECT * EXCLUDE (received_at, header_status, is_record, is_malformed, is_accepted, is_blank)
FROM export_records WHERE is_accepted
