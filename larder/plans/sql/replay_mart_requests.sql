-- uses: join_fact_dimension
SELECT
    execution_date, count(DISTINCT request_id) AS runs, count(*) AS mart_rows,
    sum(units)::BIGINT AS units, sum(visits)::BIGINT AS visits
FROM join_fact_dimension JOIN run_requests ON job_name = 'mart' AND ds - 1 = execution_date
GROUP BY execution_date
