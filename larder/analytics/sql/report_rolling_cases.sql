-- uses: final_reports
WITH days AS (
    SELECT
        area, unnest(generate_series(min(update_date), max(update_date), INTERVAL 1 DAY))::DATE AS update_date
    FROM final_reports
    GROUP BY area
)
SELECT
    area, update_date, fetch_id IS NOT NULL AS reported, new_cases,
    last_value(total_cases IGNORE NULLS) OVER series AS total_cases,
    avg(new_cases) OVER (series ROWS 6 PRECEDING) AS mean_new_cases_7d
FROM days LEFT JOIN final_reports USING (area, update_date)
WINDOW series AS (PARTITION BY area ORDER BY update_date)
