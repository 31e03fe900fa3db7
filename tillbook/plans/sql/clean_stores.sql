-- uses: store_texts
-- DuckDB maps case letter by letter, whereas Unicode upper-cases the sharp s to two letters.
SELECT * REPLACE (upper(replace(store_id, 'ß', 'SS')) AS store_id) FROM store_texts
