-- Current requests that no activity references.
WITH current_requests AS (
    SELECT * FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, loaded_at DESC, request_type DESC NULLS LAST, created_at DESC NULLS LAST,
                 status DESC NULLS LAST, method_received DESC NULLS LAST, details DESC NULLS LAST) = 1
)
SELECT request_id, request_type, created_at, status
FROM current_requests c
WHERE NOT EXISTS (SELECT 1 FROM activities a WHERE a.request_id = c.request_id)
