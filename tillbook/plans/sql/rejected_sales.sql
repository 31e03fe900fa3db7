-- uses: screened_sales
SELECT * FROM screened_sales WHERE reason IS NOT NULL
