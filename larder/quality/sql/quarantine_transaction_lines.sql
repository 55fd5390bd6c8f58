-- uses: delivered_records
SELECT
    file_id, line_no,
    CASE
        WHEN NOT accepted THEN 'bad_header'
        WHEN execution_date IS NULL THEN 'bad_week'
        WHEN texts[2] IS NULL OR texts[3] IS NULL THEN 'missing_key'
        WHEN list_count(texts) - 2
            > list_count([store_num, units, visits, hhs, spend, price, base_price, feature, display, tpr_only])
            THEN 'bad_number'
        WHEN length(texts[3]) > 100 THEN 'long_upc'
    END AS reason,
    line
FROM delivered_records
WHERE reason IS NOT NULL
