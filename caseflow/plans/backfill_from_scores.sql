-- Encoded pre-cutover rows with their latest supplied score and the selective override.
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
), latest_scores AS (
    SELECT * FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY scored_at DESC, model_version DESC NULLS LAST, block_id DESC NULLS LAST, logits DESC NULLS LAST) = 1
), decoded AS (
    SELECT s.request_id, s.block_id, p.newlabel, k.category AS newid
    FROM latest_scores s,
    LATERAL (SELECT CAST(list_position(s.logits, list_max(s.logits)) - 1 AS INTEGER) AS newlabel) p
    LEFT JOIN category_codes k ON k.model_version = s.model_version AND k.code = p.newlabel
), backfilled AS (
    SELECT u.servreqid, u.text, u.origid, u.id, u.label, d.newlabel, d.newid, d.block_id,
           CASE WHEN d.newid = 'HSG-Unauthorized Encampment' THEN d.newid ELSE u.id END AS final_type
    FROM unlabelled u JOIN decoded d ON CAST(u.servreqid AS BIGINT) = d.request_id
)
SELECT * FROM backfilled
