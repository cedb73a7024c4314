SELECT upload_id, record_no, cells FROM csv_kept_records
