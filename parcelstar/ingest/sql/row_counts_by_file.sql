-- uses: load_counts_by_file
SELECT file_id, table_name, rows_loaded, rows_rejected FROM load_counts_by_file
