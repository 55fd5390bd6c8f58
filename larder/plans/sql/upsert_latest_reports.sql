-- uses: final_reports
SELECT area, update_date, updated_at, fetch_id, total_cases, new_cases, in_care FROM final_reports
