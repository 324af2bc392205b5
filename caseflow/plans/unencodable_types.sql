-- Export rows that label encoding drops, by side and type.
WITH current_requests AS (
    SELECT * FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, loaded_at DESC, request_type DESC NULLS LAST, created_at DESC NULLS LAST,
                 status DESC NULLS LAST, method_received DESC NULLS LAST, details DESC NULLS LAST) = 1
), inquiry_answers AS (
    SELECT request_id, answer FROM request_answers
    WHERE question = 'What is the nature of your inquiry?' AND answer IS NOT NULL
), corpus AS (
    SELECT c.request_id, c.created_at, c.request_type, c.details, a.answer,
           coalesce(c.details, '') || ' ' || coalesce(a.answer, '') AS alldetails
    FROM current_requests c LEFT JOIN inquiry_answers a USING (request_id)
), sides AS (
    SELECT 'post' AS side, request_type FROM corpus
    WHERE created_at > TIMESTAMP '2022-06-26 00:00:00' AND alldetails IS NOT NULL AND alldetails <> ' '
    UNION ALL
    SELECT 'pre' AS side, request_type FROM corpus
    WHERE created_at < TIMESTAMP '2022-06-27 00:00:00' AND alldetails IS NOT NULL AND alldetails <> ' '
)
SELECT side, request_type, count(*) AS n_rows
FROM sides LEFT JOIN type_merges m ON m.source_type = sides.request_type
WHERE request_type IS NULL OR NOT EXISTS (
    SELECT 1 FROM category_codes k WHERE k.model_version = 'v2' AND k.category = coalesce(m.target_type, sides.request_type))
GROUP BY side, request_type
