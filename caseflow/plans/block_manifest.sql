-- Blocks of 5,000 positions over the rows to score; the last may be short.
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
), merged AS (
    SELECT CAST(request_id AS VARCHAR) AS servreqid, alldetails AS text, request_type AS origid,
           coalesce(m.target_type, request_type) AS id, created_at
    FROM corpus LEFT JOIN type_merges m ON m.source_type = corpus.request_type
    WHERE alldetails IS NOT NULL AND alldetails <> ' ' AND request_type IS NOT NULL
), unlabelled AS (
    SELECT servreqid, text, origid, id, k.code AS label
    FROM merged JOIN category_codes k ON k.model_version = 'v2' AND k.category = merged.id
    WHERE created_at < TIMESTAMP '2022-06-27 00:00:00'
), n AS (SELECT count(*) AS n FROM unlabelled)
SELECT CAST(b AS INTEGER) AS block_id, b * 5000 AS start_row, least((b + 1) * 5000, n) AS end_row,
       least((b + 1) * 5000, n) - b * 5000 AS n_rows
FROM n, range(0, CAST(ceil(n / 5000.0) AS BIGINT)) t(b)
