SELECT
    *,
    store_num IS NOT NULL AND upc IS NOT NULL
        AND count(*) OVER (PARTITION BY execution_date, store_num, upc) > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM fact_history GROUP BY ALL)
