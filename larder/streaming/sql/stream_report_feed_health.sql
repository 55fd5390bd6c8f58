-- uses: json_to_rows
SELECT
    time_bucket(INTERVAL 6 HOUR, fetched_at) - to_hours(6 * steps_back) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS fetches,
    count(*) FILTER (updated_at IS NULL) AS unusable,
    count(*) FILTER (update_date < fetched_at::DATE) AS stale
FROM json_to_rows, range(4) steps (steps_back)
GROUP BY window_start
