-- uses: final_reports
SELECT
    today.area, today.update_date, yesterday.total_cases AS previous_total, today.new_cases,
    today.total_cases, today.total_cases - yesterday.total_cases - today.new_cases AS unexplained
FROM final_reports today
JOIN final_reports yesterday ON yesterday.area = today.area AND yesterday.update_date = today.update_date - 1
WHERE unexplained <> 0
