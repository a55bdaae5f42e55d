WITH marked AS (
    SELECT
        *,
        if(is_deleted, 'deleted', order_status) AS status,
        [status] IS DISTINCT FROM lag([status]) OVER (
            PARTITION BY order_id ORDER BY updated_at, update_id
        ) AS opens
    FROM (SELECT DISTINCT * FROM order_updates)
),
numbered AS (
    SELECT
        *,
        count_if(opens) OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS period
    FROM marked
)
SELECT
    order_id,
    period::INTEGER AS period_number,
    status,
    min(updated_at) AS started_at,
    lead(min(updated_at)) OVER (PARTITION BY order_id ORDER BY period) AS ended_at,
    count(*) AS updates
FROM numbered
GROUP BY order_id, period, status
