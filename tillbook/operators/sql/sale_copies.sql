-- uses: sale_texts
-- Each distinct raw sale with its number of copies.
SELECT *, concat(*COLUMNS(*)) = '' AS is_blank, count(*) AS copies
FROM sale_texts GROUP BY ALL
