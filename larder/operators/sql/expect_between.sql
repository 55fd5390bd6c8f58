-- uses: sized_products
SELECT
    'litres' AS column_name,
    count(*) AS element_count,
    count(*) - count(litres) AS missing_count,
    count(*) FILTER (litres NOT BETWEEN 0 AND 2) AS unexpected_count,
    unexpected_count = 0 AS success
FROM sized_products
WHERE line_id IS NULL
