-- uses: sized_products
SELECT
    dumped_at,
    count(*) AS element_count,
    count(*) FILTER (status = 'malformed') AS malformed_count,
    count(*) FILTER (status = 'unknown_unit') AS missing_count,
    count(*) FILTER (litres NOT BETWEEN 0 AND 2) AS unexpected_count,
    min(litres) AS min_litres,
    max(litres) AS max_litres,
    bool_and(passes) AS success
FROM sized_products
WHERE line_id IS NOT NULL
GROUP BY dumped_at
