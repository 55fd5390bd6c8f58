-- uses: placed_facts
WITH weekly AS (
    SELECT store_num, execution_date, sub_category, upc, sum(units) AS units, bool_or(promoted) AS promoted
    FROM placed_facts
    WHERE units > 0
    GROUP BY ALL
)
SELECT
    affected.upc AS affected_upc, rival.upc AS rival_upc, sub_category,
    count(*) FILTER (rival.promoted) AS exposed_weeks,
    count(*) FILTER (NOT rival.promoted) AS quiet_weeks,
    avg(affected.units) FILTER (rival.promoted) AS exposed_units,
    avg(affected.units) FILTER (NOT rival.promoted) AS quiet_units,
    exposed_units / quiet_units AS units_ratio
FROM weekly affected JOIN weekly rival USING (store_num, execution_date, sub_category)
WHERE affected.upc <> rival.upc AND NOT affected.promoted
GROUP BY affected.upc, rival.upc, sub_category
HAVING exposed_weeks > 0 AND quiet_weeks > 0
