-- Current requests per (period, type) and their share of the period.
WITH current_requests AS (
    SELECT * FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, loaded_at DESC, request_type DESC NULLS LAST, created_at DESC NULLS LAST,
                 status DESC NULLS LAST, method_received DESC NULLS LAST, details DESC NULLS LAST) = 1
), counted AS (
    SELECT CASE WHEN created_at < TIMESTAMP '2022-06-27 00:00:00' THEN 'pre'
                WHEN created_at >= TIMESTAMP '2022-06-27 00:00:00' THEN 'post' END AS period,
           request_type, count(*) AS n_requests
    FROM current_requests GROUP BY 1, 2
)
SELECT period, request_type, n_requests, n_requests / sum(n_requests) OVER (PARTITION BY period) AS share
FROM counted
