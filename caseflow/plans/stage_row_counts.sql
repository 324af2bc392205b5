-- Row count of every stage from the raw export to the scored history.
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
), post_rows AS (
    SELECT * FROM corpus
    WHERE created_at > TIMESTAMP '2022-06-26 00:00:00' AND alldetails IS NOT NULL AND alldetails <> ' '
), pre_rows AS (
    SELECT * FROM corpus
    WHERE created_at < TIMESTAMP '2022-06-27 00:00:00' AND alldetails IS NOT NULL AND alldetails <> ' '
), post_encoded AS (
    SELECT count(*) AS n FROM merged JOIN category_codes k ON k.model_version = 'v2' AND k.category = merged.id
    WHERE created_at > TIMESTAMP '2022-06-26 00:00:00'
), last_activity AS (
    SELECT * FROM activities
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY activity_id DESC NULLS FIRST, completed_at DESC NULLS FIRST, activity_created_at DESC,
                 activity_type DESC NULLS LAST, outcome DESC NULLS LAST, activity_details DESC NULLS LAST) = 1
), latest_scores AS (
    SELECT * FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY scored_at DESC, model_version DESC NULLS LAST, block_id DESC NULLS LAST, logits DESC NULLS LAST) = 1
)
SELECT 'service_requests' AS stage, count(*) AS n_rows FROM service_requests
UNION ALL SELECT 'current_requests', count(*) FROM current_requests
UNION ALL SELECT 'ordered_activities', count(*) FROM current_requests JOIN activities USING (request_id)
UNION ALL SELECT 'request_elapsed_hours', count(*) FROM current_requests JOIN last_activity USING (request_id)
UNION ALL SELECT 'detail_text_corpus', count(*) FROM corpus
UNION ALL SELECT 'post_period_export', count(*) FROM post_rows
UNION ALL SELECT 'pre_period_export', count(*) FROM pre_rows
UNION ALL SELECT 'train', CAST(round_even(0.8 * n, 0) AS BIGINT) FROM post_encoded
UNION ALL SELECT 'test', n - CAST(round_even(0.8 * n, 0) AS BIGINT) FROM post_encoded
UNION ALL SELECT 'unlabelled', count(*) FROM unlabelled
UNION ALL SELECT 'backfill_from_scores', count(*) FROM unlabelled u JOIN latest_scores s ON CAST(u.servreqid AS BIGINT) = s.request_id
