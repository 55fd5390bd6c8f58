SELECT * FROM source_stores
