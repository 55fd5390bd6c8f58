-- uses: placed_facts
WITH weekly AS (
    SELECT
        store_num, upc, execution_date AS week, bool_or(promoted) AS promoted,
        coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(spend), 0) AS spend
    FROM placed_facts
    WHERE store_num IS NOT NULL AND upc IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, if(lag(promoted) OVER listing AND lag(week) OVER listing = week - 7, 0, 1) AS starts
    FROM weekly
    WINDOW listing AS (PARTITION BY store_num, upc ORDER BY week)
), episodes AS (
    SELECT
        store_num, upc, min(week) AS first_week, max(week) AS last_week, count(*)::INTEGER AS weeks,
        sum(units)::BIGINT AS units, sum(spend) AS spend
    FROM (SELECT *, sum(starts) OVER (PARTITION BY store_num, upc ORDER BY week) AS episode FROM marked)
    WHERE promoted
    GROUP BY store_num, upc, episode
)
SELECT e.*, b.units AS units_before, a.units AS units_after
FROM episodes e
LEFT JOIN weekly b ON b.store_num = e.store_num AND b.upc = e.upc AND b.week = first_week - 7
LEFT JOIN weekly a ON a.store_num = e.store_num AND a.upc = e.upc AND a.week = last_week + 7
