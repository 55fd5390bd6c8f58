WITH trade AS (
    SELECT store_num, execution_date, coalesce(sum(spend), 0) AS spend
    FROM fact_history
    WHERE store_num IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT
        coalesce(b.execution_date, a.execution_date + 364) AS execution_date,
        count(*) FILTER (a.store_num = b.store_num) AS same_stores,
        coalesce(sum(b.spend) FILTER (a.store_num IS NOT NULL), 0) AS spend,
        coalesce(sum(a.spend) FILTER (b.store_num IS NOT NULL), 0) AS spend_year_ago,
        coalesce(sum(b.spend) FILTER (a.store_num IS NULL), 0) AS gained_spend,
        coalesce(sum(a.spend) FILTER (b.store_num IS NULL), 0) AS lost_spend
    FROM trade b FULL JOIN trade a ON a.store_num = b.store_num AND a.execution_date + 364 = b.execution_date
    GROUP BY 1
    HAVING count(a.store_num) > 0 AND count(b.store_num) > 0
)
SELECT
    execution_date, same_stores, spend, spend_year_ago,
    if(spend_year_ago > 0, spend::DOUBLE / spend_year_ago::DOUBLE, NULL) AS growth_ratio,
    gained_spend, lost_spend
FROM compared
