WITH weekly AS (
    SELECT upc, execution_date, coalesce(sum(spend), 0) AS spend FROM fact_history GROUP BY ALL
)
SELECT
    b.upc, b.execution_date, b.spend,
    sum(a.spend) FILTER (a.execution_date >= b.execution_date - 27) AS spend_4w,
    sum(a.spend) FILTER (a.execution_date >= b.execution_date - 90) AS spend_13w,
    sum(a.spend) FILTER (year(a.execution_date) = year(b.execution_date)) AS spend_ytd,
    sum(a.spend) FILTER (a.execution_date = b.execution_date - 364) AS spend_year_ago
FROM weekly b JOIN weekly a ON a.upc = b.upc AND a.execution_date <= b.execution_date
GROUP BY b.upc, b.execution_date, b.spend
