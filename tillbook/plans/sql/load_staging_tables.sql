-- uses: load_records
WITH targets AS (
    SELECT unnest(['stg_store', 'stg_product', 'stg_sales']) AS target_table
    UNION SELECT target_table FROM load_lines
)
SELECT target_table,
    (SELECT count(DISTINCT file_id) FROM load_lines l WHERE l.target_table = targets.target_table)
        AS files,
    count(line_no) AS source_rows,
    count(line_no) FILTER (reason IS NULL) AS loaded_rows,
    count(reason) AS rejected_rows,
    CAST(coalesce(sum(len([1 FOR cell IN f IF cell.text IS NULL])) FILTER (reason IS NULL), 0)
        AS BIGINT) AS null_values
FROM targets LEFT JOIN load_records USING (target_table)
GROUP BY targets.target_table
