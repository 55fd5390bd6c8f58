-- uses: placed_facts
WITH RECURSIVE weekly AS MATERIALIZED (
    SELECT
        store_num, upc, execution_date, sum(units)::BIGINT AS units, bool_or(promoted) AS promoted,
        row_number() OVER (PARTITION BY store_num, upc ORDER BY execution_date) AS week_no
    FROM placed_facts
    WHERE store_num IS NOT NULL AND upc IS NOT NULL AND units > 0
    GROUP BY store_num, upc, execution_date
), smoothed AS (
    SELECT *, if(promoted, NULL, units::DOUBLE) AS baseline FROM weekly WHERE week_no = 1
    UNION ALL
    SELECT
        b.*,
        CASE
            WHEN b.promoted THEN baseline
            WHEN baseline IS NULL THEN b.units
            ELSE 0.25 * b.units::DOUBLE + 0.75 * baseline
        END
    FROM smoothed a JOIN weekly b ON a.store_num = b.store_num AND a.upc = b.upc AND a.week_no + 1 = b.week_no
)
SELECT * EXCLUDE (week_no) FROM smoothed
