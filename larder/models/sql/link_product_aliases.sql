WITH RECURSIVE tidy AS (
    SELECT
        upc,
        nullif(ltrim(trim(upc, ' '), '0'), '') AS bare_code,
        list_transform(
            [description, manufacturer, product_size],
            lambda text: translate(
                nullif(trim(text, ' '), ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
            )
        ) AS texts
    FROM source_products
    WHERE upc IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.upc, b.upc AS other FROM tidy a JOIN tidy b USING (bare_code)
    UNION
    SELECT a.upc, b.upc FROM tidy a JOIN tidy b USING (texts) WHERE list_count(texts) = 3
), reached AS (
    SELECT upc, upc AS other FROM tidy
    UNION
    SELECT reached.upc, links.other FROM reached JOIN links ON links.upc = reached.other
)
SELECT upc, min(other) AS canonical_upc, count(*) AS group_size FROM reached GROUP BY upc
