WITH versions AS (
  SELECT request_id, updated_at AS version_updated_at, status, request_type FROM service_requests
  QUALIFY row_number() OVER (
    PARTITION BY request_id, updated_at ORDER BY loaded_at DESC, status DESC NULLS FIRST, request_type DESC NULLS FIRST
  ) = 1
)
SELECT a.request_id, activity_id, activity_type, activity_created_at, completed_at, version_updated_at, status, request_type
FROM activities a ASOF LEFT JOIN versions v ON a.request_id = v.request_id AND a.activity_created_at >= v.version_updated_at
