WITH checks (execution_date, column_name, value, low, high) AS (
    SELECT execution_date, 'spend', spend, 0, NULL FROM fact_history
    UNION ALL SELECT execution_date, 'units', units, 0, NULL FROM fact_history
    UNION ALL SELECT execution_date, 'visits', visits, 0, units FROM fact_history
    UNION ALL SELECT execution_date, 'hhs', hhs, 0, visits FROM fact_history
    UNION ALL SELECT execution_date, 'price', price, 0.01, 99999999.99 FROM fact_history
    UNION ALL SELECT execution_date, 'base_price', base_price, 0.01, 99999999.99 FROM fact_history
    UNION ALL SELECT execution_date, 'feature', feature, 0, 1 FROM fact_history
    UNION ALL SELECT execution_date, 'display', display, 0, 1 FROM fact_history
    UNION ALL SELECT execution_date, 'tpr_only', tpr_only, 0, 1 FROM fact_history
)
SELECT
    execution_date, column_name,
    count(*) AS element_count,
    count(*) - count(value) AS missing_count,
    count(*) FILTER (value < low OR value > high) AS unexpected_count,
    unexpected_count = 0 AS success
FROM checks
GROUP BY execution_date, column_name
