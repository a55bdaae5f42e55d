SELECT
    DATE '2016-01-01' + days::INTEGER AS date_id,
    year(date_id)::INTEGER AS year,
    month(date_id)::INTEGER AS month,
    day(date_id)::INTEGER AS day,
    dayofweek(date_id)::INTEGER AS day_of_week,
    month(date_id) IN (11, 12, 1) AS is_peak_season
FROM range(DATE '2019-12-31' - DATE '2016-01-01' + 1) AS calendar (days)
