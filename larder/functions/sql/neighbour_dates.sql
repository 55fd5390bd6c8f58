SELECT
    fetch_id,
    fetched_at::DATE AS ds,
    ds - 1 AS yesterday_ds,
    ds + 1 AS tomorrow_ds,
    ds + ((10 - dayofweek(ds)) % 7)::INTEGER AS week_end,
    strftime(week_end, '%d-%b-%y') AS week_label,
    week_end + 1 AS weekly_run_date
FROM report_documents
