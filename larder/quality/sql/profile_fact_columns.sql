WITH cells AS (
    SELECT column_name, text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_history) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
), counted AS (
    SELECT
        column_name, text, count(*) AS n,
        if(column_name IN ('week_end_date', 'upc'), NULL, try_cast(text AS DECIMAL(38, 2))) AS number
    FROM cells
    GROUP BY column_name, text
)
SELECT
    column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(text IS NULL, n, 0))::BIGINT AS null_count,
    count(text) AS distinct_count,
    first(text ORDER BY number, text) FILTER (text IS NOT NULL) AS min_value,
    last(text ORDER BY number, text) FILTER (text IS NOT NULL) AS max_value,
    first(text ORDER BY n DESC, number, text) FILTER (text IS NOT NULL) AS top_value,
    max(if(text IS NULL, 0, n)) AS top_count
FROM counted
GROUP BY column_name
