-- uses: csv_records, rejected_records
FROM csv_records ANTI JOIN rejected_records USING (file_id, record_number)
