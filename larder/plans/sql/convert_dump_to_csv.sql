-- uses: dump_fields
SELECT
    line_id, dumped_at, len(fields)::INTEGER AS field_count,
    array_to_string(list_transform(fields, lambda field: CASE
        WHEN field IS NULL THEN ''
        WHEN field = '' OR regexp_matches(field, '[,"\n\r]') THEN '"' || replace(field, '"', '""') || '"'
        ELSE field
    END), ',') AS csv_record
FROM dump_fields
WHERE kind = 'store'
