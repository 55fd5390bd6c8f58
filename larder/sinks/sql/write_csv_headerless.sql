SELECT * FROM source_products
