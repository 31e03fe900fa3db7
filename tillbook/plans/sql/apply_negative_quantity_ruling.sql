SELECT * EXCLUDE settled REPLACE (
    CAST(IF(settled, abs(CAST(quantity AS BIGINT)), quantity) AS INT) AS quantity,
    IF(settled, false, flag_negative_quantity) AS flag_negative_quantity)
FROM (
    SELECT *, flag_negative_quantity AND quantity IS DISTINCT FROM -2147483648 AS settled
    FROM fact_sales
)
