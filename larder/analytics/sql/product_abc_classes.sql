WITH assortment AS (
    SELECT upc, coalesce(sum(spend) FILTER (spend > 0), 0) AS spend
    FROM (SELECT DISTINCT upc FROM source_products WHERE upc IS NOT NULL) LEFT JOIN fact_history USING (upc)
    GROUP BY upc
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(spend) OVER best AS running, sum(spend) OVER () AS total
    FROM assortment
    WINDOW best AS (ORDER BY spend DESC, upc)
)
SELECT
    upc, spend, place, running::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
    CASE
        WHEN spend = 0 THEN 'unsold'
        WHEN (running - spend) * 100 < total * 80 THEN 'A'
        WHEN (running - spend) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
