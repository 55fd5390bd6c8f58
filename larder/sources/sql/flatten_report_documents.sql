-- uses: document_members
SELECT
    fetch_id, field_name, json_type,
    if(json_type IN ('string', 'boolean'), text, NULL) AS text_value,
    if(json_type = 'number', try_cast(text AS DOUBLE), NULL) AS number_value,
    if(json_type IN ('object', 'array'), text, NULL) AS nested_json
FROM document_members
