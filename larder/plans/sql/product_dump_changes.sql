-- uses: dump_fields
WITH dumps AS (
    SELECT dumped_at, lead(dumped_at) OVER (ORDER BY dumped_at) AS next_dump
    FROM (SELECT DISTINCT dumped_at FROM product_dump_lines)
), products AS (
    SELECT dumped_at, next_dump, fields[1] AS upc, fields
    FROM dump_fields JOIN dumps USING (dumped_at)
    WHERE kind = 'product' AND fields[1] IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY dumped_at, fields[1])
), compared AS (
    SELECT
        coalesce(later.dumped_at, earlier.next_dump) AS dumped_at,
        coalesce(later.upc, earlier.upc) AS upc,
        CASE WHEN earlier.upc IS NULL THEN 'insert' WHEN later.upc IS NULL THEN 'delete' ELSE 'update' END
            AS change_type,
        list_filter(
            ['description', 'manufacturer', 'category', 'sub_category', 'product_size'],
            lambda name, i: later.fields[i + 1] IS DISTINCT FROM earlier.fields[i + 1]
        ) AS differing,
        coalesce(later.fields, earlier.fields) AS shown
    FROM products later
    FULL JOIN products earlier ON later.upc = earlier.upc AND later.dumped_at = earlier.next_dump
)
SELECT
    dumped_at, upc, change_type,
    if(change_type = 'update', array_to_string(differing, ','), NULL) AS changed_columns,
    shown[2] AS description, shown[3] AS manufacturer, shown[4] AS category, shown[5] AS sub_category,
    shown[6] AS product_size
FROM compared
WHERE dumped_at > (SELECT min(dumped_at) FROM dumps) AND (change_type <> 'update' OR len(differing) > 0)
