WITH stores AS (
    SELECT
        store_id, min(seg_value_name) AS segment,
        max(sales_area_size_num) FILTER (sales_area_size_num > 0) AS area,
        max(avg_weekly_baskets) FILTER (avg_weekly_baskets > 0) AS baskets
    FROM source_stores
    WHERE store_id IS NOT NULL
    GROUP BY store_id
), traded AS (
    SELECT stores.*, count(DISTINCT execution_date) AS weeks, coalesce(sum(spend), 0) AS spend
    FROM stores LEFT JOIN fact_history ON store_num = store_id
    GROUP BY ALL
)
SELECT
    store_id, segment, weeks, spend,
    spend::DOUBLE / nullif(weeks, 0) / area AS weekly_spend_per_area,
    spend::DOUBLE / nullif(weeks, 0) / baskets::DOUBLE AS spend_per_basket,
    median(weekly_spend_per_area) OVER (PARTITION BY segment) AS segment_median
FROM traded
