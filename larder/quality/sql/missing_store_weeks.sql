WITH seen AS (
    SELECT DISTINCT store_num, execution_date FROM fact_history
), steps AS (
    SELECT
        store_num, execution_date AS last_seen,
        lead(execution_date) OVER (PARTITION BY store_num ORDER BY execution_date) AS next_seen
    FROM seen
    WHERE store_num IS NOT NULL
)
SELECT
    *,
    len(range(7, next_seen - last_seen, 7))::INTEGER AS missing_weeks,
    (
        SELECT count(DISTINCT execution_date)::INTEGER
        FROM seen
        WHERE execution_date > last_seen AND execution_date < next_seen
    ) AS loaded_weeks
FROM steps
WHERE next_seen - last_seen > 7
