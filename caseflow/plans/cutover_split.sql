-- Requests with details and a creation date, on one side of the 2022-06-27 cutover.
WITH current_requests AS (
    SELECT * FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, loaded_at DESC, request_type DESC NULLS LAST, created_at DESC NULLS LAST,
                 status DESC NULLS LAST, method_received DESC NULLS LAST, details DESC NULLS LAST) = 1
)
SELECT request_id AS servreqid, request_type AS servreqtype, created_at AS createdate, details AS detailtext,
       CASE WHEN created_at >= TIMESTAMP '2022-06-27 00:00:00' THEN 'post' ELSE 'pre' END AS side
FROM current_requests WHERE details IS NOT NULL AND created_at IS NOT NULL
