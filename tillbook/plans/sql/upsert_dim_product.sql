-- uses: build_dim_product
SELECT incoming.*, CASE WHEN former.product_id IS NULL THEN 'inserted'
                        WHEN incoming IS DISTINCT FROM former THEN 'updated'
                        ELSE 'unchanged' END AS change_type
FROM build_dim_product incoming
LEFT JOIN dim_product former ON incoming.product_id = former.product_id
UNION ALL SELECT *, 'retained' FROM dim_product ANTI JOIN build_dim_product USING (product_id)
