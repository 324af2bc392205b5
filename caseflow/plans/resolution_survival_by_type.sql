WITH current AS (
  SELECT request_id, request_type, created_at FROM service_requests
  QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY updated_at DESC, loaded_at DESC, created_at DESC NULLS LAST, request_type DESC NULLS LAST
  ) = 1
), last_activity AS (
  SELECT request_id, completed_at FROM activities
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY activity_id DESC NULLS FIRST, completed_at DESC NULLS FIRST) = 1
), ends AS (
  SELECT max(t) AS t FROM (
    SELECT created_at AS t FROM service_requests
    UNION ALL SELECT activity_created_at FROM activities
    UNION ALL SELECT completed_at FROM activities)
), observed AS (
  SELECT request_type, completed_at IS NOT NULL AS resolved,
    greatest(date_diff('microsecond', created_at, coalesce(completed_at, (SELECT t FROM ends))), 0) // 86400000000 AS days
  FROM current LEFT JOIN last_activity USING (request_id)
  WHERE created_at IS NOT NULL
), days AS (
  SELECT DISTINCT request_type, days FROM observed WHERE resolved
  UNION SELECT request_type, 0 FROM observed
), counted AS (
  SELECT d.request_type, d.days, count(*) AS n_at_risk, count(*) FILTER (WHERE o.resolved AND o.days = d.days) AS n_resolved
  FROM days d JOIN observed o ON o.request_type IS NOT DISTINCT FROM d.request_type AND o.days >= d.days
  GROUP BY ALL
), curve AS (
  SELECT *, product(1 - n_resolved / n_at_risk) OVER (PARTITION BY request_type ORDER BY days) AS share_open FROM counted
)
SELECT *, min(days) FILTER (WHERE share_open <= 0.500000001) OVER (PARTITION BY request_type) AS median_days
FROM curve
