SELECT
    store_id,
    left(store_name, 100) AS store_name,
    left(address_city_name, 300) AS address_city_name,
    left(address_state_prov_code, 2) AS address_state_prov_code,
    left(msa_code, 100) AS msa_code,
    left(seg_value_name, 100) AS seg_value_name,
    parking_space_qty::DECIMAL(38, 2) AS parking_space_qty,
    try_cast(sales_area_size_num AS INTEGER) AS sales_area_size_num,
    round(avg_weekly_baskets::DECIMAL(38, 5), 2)::DECIMAL(38, 2) AS avg_weekly_baskets
FROM source_stores
