-- uses: valued_sales
SELECT count(*) - count(value) AS unusable_rows FROM valued_sales
