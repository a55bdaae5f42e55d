-- One row per record after the header. A file is cut into tokens of a field and its separator.
WITH files AS (
    SELECT
        * EXCLUDE (content),
        regexp_extract_all(
            ltrim(content, chr(65279)) || chr(10), '("([^"]|"")*"|[^,\r\n]*)(,|\r?\n)'
        ) AS tokens
    FROM landing_files
),
tokens AS (
    SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM files
),
fields AS (
    SELECT
        *,
        regexp_replace(token, '(,|\r?\n)$', '') AS written,
        if(written LIKE '"%', replace(written[2:-2], '""', '"'), written) AS text,
        count_if(suffix(token, chr(10))) OVER (PARTITION BY file_id ORDER BY place DESC) AS from_end
    FROM tokens
)
SELECT
    file_id,
    table_name,
    received_at,
    row_number() OVER (PARTITION BY file_id ORDER BY from_end DESC) - 1 AS record_number,
    list(
        CASE
            WHEN text NOT IN (
                '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A'
            ) THEN text
        END
        ORDER BY place
    ) AS fields
FROM fields
GROUP BY file_id, table_name, received_at, from_end
HAVING count(*) > 1 OR max(written) <> ''
QUALIFY record_number > 0
