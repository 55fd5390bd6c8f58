-- uses: json_to_rows
SELECT fetch_id, update_date, area, total_cases, new_cases, in_care, doses
FROM json_to_rows
WHERE update_date IS NOT NULL
