-- Joined activity rows numbered per request by ascending id (nulls last), with the request's row count.
WITH current_requests AS (
    SELECT * FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, loaded_at DESC, request_type DESC NULLS LAST, created_at DESC NULLS LAST,
                 status DESC NULLS LAST, method_received DESC NULLS LAST, details DESC NULLS LAST) = 1
)
SELECT c.request_id, c.request_type, c.created_at, c.status,
       a.activity_id, a.activity_type, a.outcome, a.activity_details,
       a.activity_created_at, a.completed_at,
       row_number() OVER (
           PARTITION BY c.request_id
           ORDER BY a.activity_id ASC NULLS LAST, a.completed_at ASC NULLS LAST, a.activity_created_at ASC
       ) AS activity_order,
       count(*) OVER (PARTITION BY c.request_id) AS max_activity_number
FROM current_requests c JOIN activities a USING (request_id)
