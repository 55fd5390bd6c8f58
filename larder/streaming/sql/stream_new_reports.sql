-- uses: json_to_rows
SELECT DISTINCT area, updated_at, total_cases, new_cases, in_care
FROM json_to_rows
WHERE updated_at IS NOT NULL
