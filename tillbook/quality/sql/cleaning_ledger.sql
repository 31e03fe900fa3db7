-- uses: standard_sales
SELECT store_id, CAST(sum(copies) AS BIGINT) AS raw_rows,
    CAST(sum(IF(is_blank, copies, 0)) AS BIGINT) AS blank_rows,
    CAST(sum(IF(is_blank, 0, copies - 1)) AS BIGINT) AS duplicate_rows,
    count(*) FILTER (NOT is_blank) AS clean_rows,
    count(*) FILTER (flag_negative_quantity) AS flagged_rows
FROM standard_sales WHERE file_id IS NULL GROUP BY store_id
