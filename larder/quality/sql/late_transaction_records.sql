-- uses: delivered_records
WITH delays AS (
    SELECT *, epoch_us(arrived_at) - epoch_us((execution_date + 1)::TIMESTAMP) AS delay
    FROM delivered_records
    WHERE execution_date IS NOT NULL
), counted AS (
    SELECT
        execution_date, if(delay < 0, 0, 1 + delay // (7 * 86400000000))::INTEGER AS weeks_late,
        count(*) AS records, count(DISTINCT file_id) AS files
    FROM delays
    GROUP BY ALL
)
SELECT
    *,
    sum(records) OVER (PARTITION BY execution_date ORDER BY weeks_late)
        / sum(records) OVER (PARTITION BY execution_date) AS cumulative_share
FROM counted
