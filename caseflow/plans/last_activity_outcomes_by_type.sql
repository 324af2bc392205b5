-- Requests per (type, outcome of the last activity) and the share of the type.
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
), counted AS (
    SELECT c.request_type, l.outcome, count(*) AS n_requests
    FROM current_requests c JOIN last_activity l USING (request_id)
    GROUP BY 1, 2
)
SELECT request_type, outcome, n_requests, n_requests / sum(n_requests) OVER (PARTITION BY request_type) AS share
FROM counted
