WITH centred AS (
    SELECT
        upc, store_num,
        ln(price) - avg(ln(price)) OVER listing AS x,
        ln(units) - avg(ln(units)) OVER listing AS y,
        count(DISTINCT price) OVER listing > 1 AND count(DISTINCT units) OVER listing > 1 AS varies
    FROM fact_history
    WHERE store_num IS NOT NULL AND upc IS NOT NULL AND units > 0 AND price BETWEEN 0.01 AND 99999999.99
        AND feature = 0 AND display = 0
    WINDOW listing AS (PARTITION BY upc, store_num)
)
SELECT upc, count(*) AS observations, count(DISTINCT store_num) AS stores, sum(x * y) / sum(x * x) AS elasticity
FROM centred
GROUP BY upc
HAVING count(*) >= 30 AND bool_or(varies)
