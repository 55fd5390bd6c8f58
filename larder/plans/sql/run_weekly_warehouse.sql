-- uses: refresh_product_dimension, stream_transaction_files
SELECT
    description AS product_description, try_cast(price AS DECIMAL(10, 2)) AS price,
    units, visits, execution_date
FROM stream_transaction_files JOIN refresh_product_dimension USING (upc)
WHERE week_end_date = '26-May-21'
