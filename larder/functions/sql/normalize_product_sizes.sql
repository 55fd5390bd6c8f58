-- uses: sized_products
SELECT line_id, upc, product_size AS size_text, amount, unit, litres, status
FROM sized_products
WHERE line_id IS NOT NULL
