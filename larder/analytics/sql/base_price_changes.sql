WITH weekly AS (
    SELECT store_num, upc, execution_date, max(base_price) AS price
    FROM fact_history
    WHERE store_num IS NOT NULL AND upc IS NOT NULL AND base_price > 0
    GROUP BY ALL
), runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY store_num, upc ORDER BY execution_date)
            - row_number() OVER (PARTITION BY store_num, upc, price ORDER BY execution_date) AS run
    FROM weekly
), periods AS (
    SELECT store_num, upc, price, min(execution_date) AS since FROM runs GROUP BY store_num, upc, price, run
)
SELECT
    store_num, upc, since AS execution_date, lag(price) OVER listing AS old_price, price AS new_price,
    new_price::DOUBLE / old_price::DOUBLE AS price_ratio, lag(since) OVER listing AS old_price_since
FROM periods
WINDOW listing AS (PARTITION BY store_num, upc ORDER BY since)
QUALIFY old_price IS NOT NULL
