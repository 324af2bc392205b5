WITH current AS (
  SELECT request_id, request_type, created_at FROM service_requests
  QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY updated_at DESC, loaded_at DESC, created_at DESC NULLS LAST, request_type DESC NULLS LAST
  ) = 1
), work AS (
  SELECT DISTINCT request_id, request_type, created_at, greatest(activity_created_at, created_at) AS began, completed_at AS ended
  FROM current JOIN activities USING (request_id)
  WHERE completed_at > activity_created_at AND completed_at > created_at
), placed AS (
  SELECT *, max(ended) OVER (PARTITION BY request_id ORDER BY began, ended ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
  FROM work
), per_request AS (
  SELECT request_id, any_value(request_type) AS request_type,
    date_diff('microsecond', any_value(created_at), min(began)) AS before,
    date_diff('microsecond', min(began), max(ended)) AS whole,
    coalesce(sum(date_diff('microsecond', busy_until, began)) FILTER (WHERE began > busy_until), 0) AS idle
  FROM placed GROUP BY request_id
)
SELECT request_type, count(*) AS n_requests, sum(before)::DOUBLE / 3600000000 / count(*) AS avg_hours_before,
  sum(whole - idle)::DOUBLE / 3600000000 / count(*) AS avg_hours_under_way, sum(idle)::DOUBLE / 3600000000 / count(*) AS avg_hours_idle
FROM per_request GROUP BY request_type
