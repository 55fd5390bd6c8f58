WITH used AS (
    SELECT
        store_num, upc, units,
        CASE
            WHEN feature = 1 AND display = 1 THEN 'feature_display'
            WHEN feature = 1 THEN 'feature'
            WHEN display = 1 THEN 'display'
            WHEN tpr_only = 1 THEN 'tpr_only'
        END AS promotion
    FROM fact_history
    WHERE units > 0 AND feature IN (0, 1) AND display IN (0, 1) AND tpr_only IN (0, 1)
), baselines AS (
    SELECT store_num, upc, avg(units) AS baseline FROM used WHERE promotion IS NULL GROUP BY ALL
)
SELECT
    upc, promotion, count(*) AS promoted_rows, count(DISTINCT store_num) AS stores,
    sum(units)::BIGINT AS units, sum(baseline) AS baseline_units, sum(units) / sum(baseline) AS lift
FROM used JOIN baselines USING (store_num, upc)
WHERE promotion IS NOT NULL
GROUP BY ALL
