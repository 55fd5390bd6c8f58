-- uses: placed_facts
WITH weekly AS (
    SELECT
        execution_date, category, upc,
        coalesce(sum(spend), 0) AS spend, coalesce(sum(units), 0)::BIGINT AS units
    FROM placed_facts
    WHERE category IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT
        *, row_number() OVER (PARTITION BY execution_date, category ORDER BY spend DESC, upc)::INTEGER AS place
    FROM weekly
)
SELECT b.execution_date, b.category, b.place, b.upc, b.spend, b.units, a.place AS previous_place
FROM ranked b LEFT JOIN ranked a ON a.upc = b.upc AND a.execution_date = b.execution_date - 7
WHERE b.place <= 5
