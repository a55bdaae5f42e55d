-- uses: load_counts_by_file
SELECT
    table_name,
    make_timestamp(epoch_us(received_at))::DATE AS received_date,
    count(*) AS files,
    sum(rows_loaded)::BIGINT AS rows_loaded,
    sum(rows_rejected)::BIGINT AS rows_rejected
FROM load_counts_by_file
GROUP BY ALL
