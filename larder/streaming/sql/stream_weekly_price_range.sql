SELECT
    execution_date, upc, count(*) AS fact_rows, coalesce(sum(units), 0)::BIGINT AS units,
    count(usable) AS priced_rows, min(usable) AS min_price, max(usable) AS max_price, avg(usable) AS mean_price
FROM (SELECT *, if(price >= 0.01, try_cast(price AS DECIMAL(10, 2)), NULL) AS usable FROM fact_history)
WHERE upc IS NOT NULL
GROUP BY ALL
