-- The source products (without a line_id) and the dumped ones, with their sizes converted.
-- uses: dump_fields
WITH products AS (
    SELECT NULL::BIGINT AS line_id, NULL::TIMESTAMP AS dumped_at, 6 AS field_count, * FROM source_products
    UNION ALL
    SELECT line_id, dumped_at, len(fields), fields[1], fields[2], fields[3], fields[4], fields[5], fields[6]
    FROM dump_fields
    WHERE kind = 'product'
), split AS (
    SELECT *, if(len(string_split(product_size, ' ')) = 2, string_split(product_size, ' '), NULL) AS parts
    FROM products
), measured AS (
    SELECT
        *, parts[1] AS amount, parts[2] AS unit,
        CASE
            WHEN regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(amount AS DOUBLE))
            THEN amount::DOUBLE
        END AS number,
        CASE unit
            WHEN 'OZ' THEN number * 0.0295735
            WHEN 'LT' THEN number
            WHEN 'ML' THEN number / 1000
            WHEN 'CT' THEN number * 0.00001
        END AS litres
    FROM split
)
SELECT
    *,
    CASE
        WHEN unit IS NULL OR (unit IN ('OZ', 'LT', 'ML', 'CT') AND number IS NULL) THEN 'malformed'
        WHEN litres IS NULL THEN 'unknown_unit'
        ELSE 'converted'
    END AS status,
    status <> 'malformed' AND coalesce(litres BETWEEN 0 AND 2, true) AS passes,
    round(try_cast(litres AS DECIMAL(30, 12)), 2)::DECIMAL(38, 2) AS stored_litres
FROM measured
