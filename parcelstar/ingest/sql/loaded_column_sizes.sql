-- uses: csv_records, declared_columns, rejected_records
-- Undeclared columns are text, so a bad review score turns no record away.
WITH columns AS (
    SELECT
        *,
        table_name <> 'raw_order_reviews' AND column_name NOT IN (
            'order_approved_at', 'order_delivered_carrier_date', 'shipping_limit_date'
        ) AS declared,
        number_type = '' OR NOT declared AS is_text
    FROM declared_columns
    SEMI JOIN landing_files USING (table_name)
),
loaded AS (
    FROM csv_records
    ANTI JOIN (FROM rejected_records WHERE column_name IS DISTINCT FROM 'review_score')
    USING (file_id, record_number)
)
SELECT
    table_name,
    column_name,
    declared,
    count(fields[place]) AS filled_values,
    if(is_text, coalesce(sum(length(fields[place])), 0)::BIGINT, NULL) AS characters,
    if(is_text, count(*) FILTER (regexp_matches(fields[place], '[\r\n]')), NULL) AS multiline_values
FROM columns
LEFT JOIN loaded USING (table_name)
GROUP BY table_name, column_name, declared, is_text
