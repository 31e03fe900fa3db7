-- uses: screened_sales
SELECT * EXCLUDE reason FROM screened_sales WHERE reason IS NULL
