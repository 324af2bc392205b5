-- Requests whose last activity completed before creation (rounded hours below zero).
WITH current_requests AS (
    SELECT * FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, loaded_at DESC, request_type DESC NULLS LAST, created_at DESC NULLS LAST,
                 status DESC NULLS LAST, method_received DESC NULLS LAST, details DESC NULLS LAST) = 1
), last_activity AS (
    SELECT * FROM activities
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY activity_id DESC NULLS FIRST, completed_at DESC NULLS FIRST, activity_created_at DESC,
                 activity_type DESC NULLS LAST, outcome DESC NULLS LAST, activity_details DESC NULLS LAST) = 1
), hours AS (
    SELECT c.request_id, c.request_type, c.created_at, l.activity_id, l.completed_at,
           sign(us) * ((abs(us) + 180000) // 360000) AS h_e4
    FROM current_requests c
    JOIN last_activity l USING (request_id),
    LATERAL (SELECT date_diff('microsecond', c.created_at, l.completed_at) AS us)
)
SELECT request_id, request_type, created_at, activity_id, completed_at,
       (h_e4 / 10000.0)::DECIMAL(18,4) AS duration_hours
FROM hours WHERE h_e4 < 0
