-- Per type: joined request-question rows, and rows asking the inquiry question (null when none or null type).
WITH current_requests AS (
    SELECT * FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, loaded_at DESC, request_type DESC NULLS LAST, created_at DESC NULLS LAST,
                 status DESC NULLS LAST, method_received DESC NULLS LAST, details DESC NULLS LAST) = 1
), joined AS (
    SELECT c.request_type, a.question FROM current_requests c JOIN request_answers a USING (request_id)
), counted AS (
    SELECT request_type, count(*) AS t1cnt,
           count(*) FILTER (WHERE question = 'What is the nature of your inquiry?') AS asked
    FROM joined GROUP BY request_type
)
SELECT request_type,
       CASE WHEN asked > 0 AND request_type IS NOT NULL THEN 'What is the nature of your inquiry?' END AS question,
       t1cnt,
       CASE WHEN asked > 0 AND request_type IS NOT NULL THEN asked END AS t2cnt
FROM counted
