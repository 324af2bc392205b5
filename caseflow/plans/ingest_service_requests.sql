-- Every export row with its first problem: exact re-export, no creation date, no type.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, request_type, created_at, status, method_received, details, updated_at, loaded_at) AS copy FROM service_requests
)
SELECT request_id, updated_at, loaded_at,
       CASE WHEN copy > 1 THEN 'exact_duplicate'
            WHEN created_at IS NULL THEN 'null_created_at'
            WHEN request_type IS NULL THEN 'null_request_type' END AS problem
FROM numbered
