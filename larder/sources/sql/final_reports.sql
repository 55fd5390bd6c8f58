-- uses: json_to_rows
SELECT *
FROM json_to_rows
WHERE updated_at IS NOT NULL AND area IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY area, update_date ORDER BY updated_at DESC, fetched_at DESC, fetch_id DESC
) = 1
