SELECT
    description AS product_description, try_cast(price AS DECIMAL(10, 2)) AS price,
    units, visits, execution_date
FROM fact_history JOIN source_products USING (upc)
