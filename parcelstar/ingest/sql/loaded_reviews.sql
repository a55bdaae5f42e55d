-- uses: loaded_records
SELECT
    file_id,
    fields[1] AS review_id,
    fields[2] AS order_id,
    try_cast(fields[3] AS INTEGER) AS review_score,
    fields[4] AS review_comment_title,
    fields[5] AS review_comment_message,
    fields[6] AS review_creation_date,
    fields[7] AS review_answer_timestamp
FROM loaded_records
WHERE table_name = 'raw_order_reviews'
