-- Every fact row with the smallest category and sub-category of its code, and whether it was promoted.
SELECT *, coalesce(1 IN (feature, display, tpr_only), false) AS promoted
FROM fact_history
LEFT JOIN (
    SELECT upc, min(category) AS category, min(sub_category) AS sub_category FROM source_products GROUP BY upc
) USING (upc)
