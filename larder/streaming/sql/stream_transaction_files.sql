-- uses: delivered_records
SELECT * EXCLUDE (arrived_at, line, accepted, texts) FROM delivered_records WHERE execution_date IS NOT NULL
