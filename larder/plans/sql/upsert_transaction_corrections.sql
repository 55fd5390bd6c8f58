-- uses: delivered_records
WITH winners AS (
    SELECT * EXCLUDE (file_id, line_no, arrived_at, line, accepted, texts)
    FROM delivered_records
    WHERE execution_date IS NOT NULL AND store_num IS NOT NULL AND upc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, store_num, upc ORDER BY arrived_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT * FROM fact_history ANTI JOIN winners USING (execution_date, store_num, upc)
UNION ALL
SELECT * FROM winners
