-- uses: valued_sales
SELECT * FROM valued_sales WHERE is_usable
