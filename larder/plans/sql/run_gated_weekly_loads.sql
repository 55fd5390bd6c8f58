-- uses: delivered_records
WITH loaded AS (
    SELECT
        ds,
        count(line_no) AS fact_rows,
        coalesce(sum((SELECT count(*) FROM source_products p WHERE p.upc = r.upc)), 0)::BIGINT AS mart_rows
    FROM (SELECT DISTINCT ds FROM run_requests WHERE job_name = 'fact')
    LEFT JOIN delivered_records r ON accepted AND week_end_date = strftime(ds - 1, '%d-%b-%y')
    GROUP BY ds
)
SELECT
    request_id,
    ds - 1 AS execution_date,
    CASE WHEN fact_rows IS NULL THEN 'not_loaded' WHEN fact_rows = 0 THEN 'loaded_empty' ELSE 'appended' END AS outcome,
    coalesce(fact_rows, 0) AS fact_rows,
    coalesce(mart_rows, 0) AS mart_rows
FROM run_requests LEFT JOIN loaded USING (ds)
WHERE job_name = 'mart'
