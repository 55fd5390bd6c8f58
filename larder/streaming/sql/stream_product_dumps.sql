-- uses: cut_products
SELECT upc, description, manufacturer, category, sub_category, product_size
FROM cut_products
WHERE dumped_at = (
    SELECT max(dumped_at) FROM (SELECT dumped_at FROM cut_products GROUP BY dumped_at HAVING bool_and(passes))
)
