-- uses: build_dim_store
SELECT incoming.*, CASE WHEN former.store_id IS NULL THEN 'inserted'
                        WHEN incoming IS DISTINCT FROM former THEN 'updated'
                        ELSE 'unchanged' END AS change_type
FROM build_dim_store incoming LEFT JOIN dim_store former ON incoming.store_id = former.store_id
UNION ALL SELECT *, 'retained' FROM dim_store ANTI JOIN build_dim_store USING (store_id)
