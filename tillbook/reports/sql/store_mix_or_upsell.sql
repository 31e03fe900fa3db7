-- uses: usable_sales
WITH chain AS (
    SELECT product_id, avg(quantity) AS chain_quantity, avg(unit_price) AS chain_price
    FROM usable_sales GROUP BY product_id
)
SELECT store_id, count(*) AS transaction_count,
    avg(chain_quantity * chain_price) AS avg_at_chain_terms,
    avg(quantity * chain_price) AS avg_at_chain_prices, avg(value) AS avg_sale,
    (SELECT avg(value) FROM usable_sales) AS chain_avg_sale
FROM usable_sales JOIN chain USING (product_id) GROUP BY store_id
