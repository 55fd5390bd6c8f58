-- uses: stream_store_dumps
SELECT * EXCLUDE (dumped_at) FROM stream_store_dumps
