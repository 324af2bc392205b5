-- Per type: requests with activities, those whose last activity is unfinished, those without a creation date.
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
)
SELECT c.request_type,
       count(*) AS n_requests,
       count(*) FILTER (WHERE l.completed_at IS NULL) AS n_unfinished,
       count(*) FILTER (WHERE c.created_at IS NULL) AS n_null_created
FROM current_requests c JOIN last_activity l USING (request_id)
GROUP BY c.request_type
