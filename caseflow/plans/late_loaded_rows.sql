-- Rows loaded more than a week after their event, per table and month of the event.
WITH events AS (
    SELECT 'service_requests' AS table_name, updated_at AS event_at, loaded_at FROM service_requests
    UNION ALL
    SELECT 'activities', coalesce(completed_at, activity_created_at), loaded_at FROM activities
), lags AS (
    SELECT table_name, CAST(date_trunc('month', event_at) AS DATE) AS month,
           date_sub('hour', event_at, loaded_at) AS lag_hours
    FROM events
)
SELECT table_name, month, count(*) AS n_rows, count(*) FILTER (WHERE lag_hours > 168) AS n_late,
       max(lag_hours) AS max_lag_hours,
       count(*) FILTER (WHERE lag_hours > 168) / count(*) AS late_share
FROM lags GROUP BY table_name, month
