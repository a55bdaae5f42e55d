SELECT
    date_trunc('hour', make_timestamp(epoch_us(updated_at))) AS hour_start,
    if(is_deleted, 'deleted', order_status) AS status,
    count(*) FILTER (received_at <= updated_at + INTERVAL 24 HOURS) AS updates,
    count(*) FILTER (received_at > updated_at + INTERVAL 24 HOURS) AS too_late
FROM (SELECT DISTINCT * FROM order_updates)
GROUP BY ALL
