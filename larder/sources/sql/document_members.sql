-- The last value of each top-level key of every body that is one strictly valid JSON object.
WITH objects AS MATERIALIZED (
    SELECT *
    FROM report_documents
    WHERE json_valid(body)
        AND regexp_matches(body, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
)
SELECT
    fetch_id, fetched_at, member.key AS field_name, member.value ->> '$' AS text,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    if(regexp_full_match(text, '-?[0-9]+'), try_cast(text AS BIGINT), NULL) AS whole
FROM objects, json_each(body) member
QUALIFY member.id = max(member.id) OVER (PARTITION BY fetch_id, member.key)
