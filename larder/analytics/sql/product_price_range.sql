-- uses: join_fact_dimension
SELECT
    product_description,
    count(*) AS mart_rows,
    count(DISTINCT execution_date) AS weeks,
    coalesce(sum(units), 0)::BIGINT AS units,
    coalesce(sum(visits), 0)::BIGINT AS visits,
    min(usable) AS min_price,
    max(usable) AS max_price,
    (max(usable) - min(usable))::DECIMAL(10, 2) AS price_range,
    median(usable::DOUBLE) AS median_price
FROM (SELECT *, if(price >= 0.01, price, NULL) AS usable FROM join_fact_dimension)
GROUP BY product_description
