-- uses: cut_products
SELECT upc, description, manufacturer, category, sub_category, product_size
FROM cut_products
WHERE line_id IS NULL
QUALIFY bool_and(passes) OVER ()
