WITH candidates AS (
    SELECT nullif(ltrim(trim(upc, ' '), '0'), '') AS bare, list(DISTINCT upc) AS codes FROM source_products GROUP BY 1
), judged AS (
    SELECT
        *,
        CASE
            WHEN upc IS NULL THEN 'no_code'
            WHEN upc IN (SELECT upc FROM source_products) THEN 'exact'
            WHEN len(codes) = 1 THEN 'repaired'
            WHEN len(codes) > 1 THEN 'ambiguous'
            ELSE 'unknown'
        END AS outcome
    FROM fact_history LEFT JOIN candidates ON bare = ltrim(trim(upc, ' '), '0')
)
SELECT
    * EXCLUDE (bare, codes, outcome) REPLACE (if(outcome = 'repaired', codes[1], upc) AS upc),
    upc AS original_upc,
    outcome
FROM judged
