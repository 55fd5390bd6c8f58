-- uses: document_members
WITH usual AS (
    SELECT
        fetch_id,
        max(text) FILTER (field_name = 'UpdateDate') AS written,
        max(text) FILTER (field_name = 'Area') AS area,
        max(whole) FILTER (field_name = 'TotalCases') AS total_cases,
        max(whole) FILTER (field_name = 'NewCases') AS new_cases,
        max(whole) FILTER (field_name = 'InCare') AS in_care,
        max(whole) FILTER (field_name = 'Doses') AS doses
    FROM document_members
    GROUP BY fetch_id
)
SELECT
    fetch_id, fetched_at,
    CASE
        WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?') AND written NOT LIKE '%/0000 %'
        THEN try_strptime(written, '%d/%m/%Y %H:%M')
    END AS updated_at,
    updated_at::DATE AS update_date,
    area, total_cases, new_cases, in_care, doses
FROM report_documents LEFT JOIN usual USING (fetch_id)
