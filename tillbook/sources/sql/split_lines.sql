-- The lines of both line tables with their unquoted fields, which are null if a quote is broken.
SELECT *,
    line_no <> 1 AND line_text <> '' AS is_record,
    CASE WHEN regexp_full_match(line_text || ',', '(?s)(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
        IF(starts_with(field, '"'), replace(field[2:-3], '""', '"'), field[:-2])
        FOR field IN regexp_extract_all(line_text || ',', '(?s)("([^"]|"")*"|[^",][^,]*|),')
    ] END AS fields
FROM (
    SELECT 'export' AS origin, * FROM export_lines
    UNION ALL BY NAME SELECT 'load' AS origin, * FROM load_lines
)
