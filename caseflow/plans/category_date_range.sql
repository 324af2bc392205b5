-- First and last creation of the encampment category under any department prefix.
WITH current_requests AS (
    SELECT * FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, loaded_at DESC, request_type DESC NULLS LAST, created_at DESC NULLS LAST,
                 status DESC NULLS LAST, method_received DESC NULLS LAST, details DESC NULLS LAST) = 1
)
SELECT min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM current_requests WHERE request_type LIKE '%Unauthorized Encampment'
