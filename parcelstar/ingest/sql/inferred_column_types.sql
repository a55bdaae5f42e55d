-- uses: csv_records, declared_columns
SELECT
    table_name,
    column_name,
    CASE
        WHEN text_values > 0 THEN 'string'
        WHEN whole_values > 0 AND null_values + decimal_values = 0 THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    null_values,
    whole_values,
    decimal_values,
    text_values
FROM (
    SELECT
        c.table_name,
        column_name,
        count(file_id) - count(fields[place]) AS null_values,
        count(*) FILTER (fields[place] ~ '^-?\d+$') AS whole_values,
        count(*) FILTER (fields[place] ~ '^-?\d+\.\d+$') AS decimal_values,
        count(fields[place]) - whole_values - decimal_values AS text_values
    FROM declared_columns AS c
    LEFT JOIN csv_records AS r ON r.table_name = c.table_name AND len(fields) = width
    WHERE c.table_name IN (SELECT table_name FROM landing_files)
    GROUP BY c.table_name, column_name
)
