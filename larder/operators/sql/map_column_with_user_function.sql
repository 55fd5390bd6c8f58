-- uses: sized_products
SELECT upc, description, manufacturer, category, sub_category, litres AS product_size
FROM sized_products
WHERE line_id IS NULL
