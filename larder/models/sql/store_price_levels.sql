WITH RECURSIVE sales AS MATERIALIZED (
    SELECT store_num, upc, units, spend::DOUBLE AS spend
    FROM fact_history
    WHERE store_num IS NOT NULL AND upc IS NOT NULL AND units > 0 AND spend > 0
), levels AS (
    SELECT DISTINCT 0 AS iteration, store_num, 0::BIGINT AS products, 1::DOUBLE AS level FROM sales
    UNION ALL
    SELECT iteration + 1, store_num, count(DISTINCT upc), sum(spend) / sum(units * chain_price)
    FROM (
        SELECT
            *, sum(spend / level) OVER (PARTITION BY upc) / sum(units) OVER (PARTITION BY upc) AS chain_price
        FROM sales JOIN levels USING (store_num)
        WHERE iteration < 10
    )
    GROUP BY iteration, store_num
)
SELECT store_num, products, level / avg(level) OVER () AS price_level FROM levels WHERE iteration = 10
