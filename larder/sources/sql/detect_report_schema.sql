-- uses: document_members
SELECT
    field_name,
    CASE
        WHEN bool_and(kind = 'number' AND whole IS NOT NULL) FILTER (kind IS NOT NULL) THEN 'bigint'
        WHEN bool_and(kind = 'number') THEN 'double'
        WHEN min(kind) = max(kind) THEN min(kind)
        ELSE 'string'
    END AS detected_type,
    count(*) AS documents,
    count(*) - count(kind) AS null_values,
    min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at
FROM (SELECT *, nullif(json_type, 'null') AS kind FROM document_members)
GROUP BY field_name
