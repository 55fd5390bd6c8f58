-- uses: cut_products
SELECT
    line_id, upc, description, manufacturer, category, sub_category,
    if(field_count = 6 AND passes, product_size, NULL) AS product_size,
    CASE
        WHEN field_count <> 6 THEN 'field_count'
        WHEN status = 'malformed' THEN 'malformed_size'
        WHEN NOT passes THEN 'out_of_range'
        ELSE 'loaded'
    END AS outcome
FROM cut_products
WHERE dumped_at = (SELECT max(dumped_at) FROM product_dump_lines)
