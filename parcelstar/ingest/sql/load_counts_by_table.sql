-- uses: load_counts_by_file, declared_columns
SELECT
    table_name,
    count(received_at) AS files,
    coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
    coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected,
    coalesce(sum(null_fields), 0)::BIGINT AS null_fields
FROM (SELECT DISTINCT table_name FROM declared_columns)
LEFT JOIN load_counts_by_file USING (table_name)
GROUP BY table_name
