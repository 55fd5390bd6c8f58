-- uses: placed_facts
WITH items AS (
    SELECT
        category, execution_date, store_num, upc, sum(units) AS q, sum(spend)::DOUBLE / sum(units) AS p,
        dense_rank() OVER (PARTITION BY category ORDER BY execution_date) AS week_no
    FROM placed_facts
    WHERE category IS NOT NULL AND store_num IS NOT NULL AND units > 0 AND spend > 0
    GROUP BY category, execution_date, store_num, upc
), links AS (
    SELECT
        b.category, b.execution_date, count(a.q) AS matched_items,
        coalesce(
            sqrt(
                sum(b.p * a.q) / sum(a.p * a.q) * sum(b.p * b.q) FILTER (a.q IS NOT NULL) / sum(a.p * b.q)
            ),
            1
        ) AS link
    FROM items b LEFT JOIN items a ON a.store_num = b.store_num AND a.upc = b.upc AND a.week_no = b.week_no - 1
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY execution_date) AS price_index FROM links
