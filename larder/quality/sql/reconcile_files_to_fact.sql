-- uses: delivered_records
WITH in_files AS (
    SELECT execution_date, store_num, texts[3] AS upc, [count(*), coalesce(sum(units), 0)] AS delivered
    FROM delivered_records
    GROUP BY ALL
), in_table AS (
    SELECT execution_date, store_num, upc, [count(*), coalesce(sum(units), 0)] AS loaded
    FROM fact_history
    GROUP BY ALL
)
SELECT
    execution_date,
    count(*) FILTER (loaded IS NULL) AS files_only,
    count(*) FILTER (delivered IS NULL) AS table_only,
    count(*) FILTER (delivered = loaded) AS matching,
    count(*) FILTER (delivered <> loaded) AS differing
FROM in_files FULL JOIN in_table USING (execution_date, store_num, upc)
WHERE execution_date IS NOT NULL AND store_num IS NOT NULL AND upc IS NOT NULL
GROUP BY execution_date
HAVING count(delivered) > 0
