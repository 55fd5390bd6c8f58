-- uses: stream_transaction_files
SELECT * EXCLUDE (file_id, line_no) FROM stream_transaction_files WHERE week_end_date = '03-Mar-21'
