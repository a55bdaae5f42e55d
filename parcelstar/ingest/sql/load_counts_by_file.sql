-- uses: loaded_records, rejected_records, declared_columns
SELECT
    file_id,
    table_name,
    received_at,
    (SELECT count(*) FROM loaded_records WHERE file_id = f.file_id) AS rows_loaded,
    (SELECT count(*) FROM rejected_records WHERE file_id = f.file_id) AS rows_rejected,
    (
        SELECT sum(len(fields) - list_count(fields)) FROM loaded_records WHERE file_id = f.file_id
    ) AS null_fields
FROM landing_files AS f
SEMI JOIN declared_columns USING (table_name)
