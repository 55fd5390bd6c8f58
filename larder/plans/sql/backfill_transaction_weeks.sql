-- uses: stream_transaction_files
SELECT * FROM fact_history WHERE execution_date NOT IN (
    SELECT unnest(generate_series(DATE '2021-02-10', DATE '2021-05-26', INTERVAL 7 DAY))::DATE
)
UNION ALL
SELECT * EXCLUDE (file_id, line_no)
FROM stream_transaction_files
WHERE execution_date BETWEEN DATE '2021-02-10' AND DATE '2021-05-26'
