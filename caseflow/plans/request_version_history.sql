WITH versions AS (
    SELECT * FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY request_id, updated_at ORDER BY loaded_at DESC,
        request_type DESC NULLS LAST, created_at DESC NULLS LAST, status DESC NULLS LAST,
        method_received DESC NULLS LAST, details DESC NULLS LAST) = 1
)
SELECT request_id, request_type, created_at, status, method_received, details, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY request_id ORDER BY updated_at) AS valid_to
FROM versions
