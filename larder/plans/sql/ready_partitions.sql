SELECT
    ds, ds - 1 AS execution_date, count(*) AS requests,
    ds - 1 IN (SELECT f.execution_date FROM fact_history f) AS is_ready
FROM run_requests
WHERE job_name = 'mart'
GROUP BY ds
