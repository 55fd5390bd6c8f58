-- Source and dumped products as the dimension would hold them.
-- uses: sized_products
SELECT
    line_id, dumped_at, field_count, status, passes,
    left(upc, 100) AS upc, left(description, 300) AS description, left(manufacturer, 100) AS manufacturer,
    left(category, 100) AS category, left(sub_category, 100) AS sub_category, stored_litres AS product_size
FROM sized_products
