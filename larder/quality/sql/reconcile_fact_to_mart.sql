WITH matched AS (
    SELECT *, (SELECT count(*) FROM source_products p WHERE p.upc = f.upc) AS n FROM fact_history f
)
SELECT
    execution_date,
    count(*) AS fact_rows,
    count(*) FILTER (upc IS NULL) AS null_key_rows,
    count(upc) FILTER (n = 0) AS unmatched_rows,
    sum(greatest(n - 1, 0))::BIGINT AS surplus_rows,
    sum(n)::BIGINT AS mart_rows,
    sum(if(abs(price) >= 100000000, n, 0))::BIGINT AS blanked_prices,
    sum(coalesce(units, 0))::BIGINT AS fact_units,
    sum(coalesce(units, 0) * n)::BIGINT AS mart_units
FROM matched
GROUP BY execution_date
