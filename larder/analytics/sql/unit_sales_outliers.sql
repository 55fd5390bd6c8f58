WITH centred AS (
    SELECT
        store_num, upc, execution_date, units,
        median(units::DOUBLE) OVER (PARTITION BY store_num, upc) AS median_units
    FROM fact_history
    WHERE store_num IS NOT NULL AND upc IS NOT NULL AND units IS NOT NULL
        AND feature = 0 AND display = 0 AND tpr_only = 0
)
SELECT *, median(abs(units - median_units)) OVER listing AS mad, (units - median_units) / mad AS score
FROM centred
WINDOW listing AS (PARTITION BY store_num, upc)
QUALIFY count(*) OVER listing >= 12 AND mad > 0 AND abs(score) > 6
