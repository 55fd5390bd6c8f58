WITH places AS (
    SELECT DISTINCT ON (store_id) store_id, address_state_prov_code AS state, seg_value_name AS segment
    FROM source_stores
    ORDER BY store_id, state NULLS LAST, segment NULLS LAST
), placed AS (
    SELECT *, date_trunc('month', execution_date)::DATE AS month_start
    FROM fact_history LEFT JOIN places ON store_id = store_num
)
SELECT
    (4 * grouping(state) + 2 * grouping(segment) + grouping(month_start))::INTEGER AS omitted,
    state, segment, month_start, count(DISTINCT store_num) AS stores,
    coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(spend), 0) AS spend,
    coalesce(sum(spend) FILTER (1 IN (feature, display, tpr_only)), 0) AS promoted_spend
FROM placed
GROUP BY CUBE (state, segment, month_start)
