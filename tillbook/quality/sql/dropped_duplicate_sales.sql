-- uses: sale_copies
SELECT * EXCLUDE (is_blank, copies), copies - 1 AS dropped_copies
FROM sale_copies WHERE copies > 1 AND NOT is_blank
