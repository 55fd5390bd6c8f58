-- uses: delivered_records
SELECT
    file_id, line_no,
    texts[1] AS week_end_date, texts[2] AS store_num, texts[3] AS upc, texts[4] AS units,
    texts[5] AS visits, texts[6] AS hhs, texts[7] AS spend, texts[8] AS price,
    texts[9] AS base_price, texts[10] AS feature, texts[11] AS display, texts[12] AS tpr_only
FROM delivered_records
WHERE accepted AND texts[1] = '03-Mar-21'
