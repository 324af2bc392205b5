-- Argmax code of every score row, decoded in that row's dictionary version.
SELECT s.request_id, s.model_version, s.block_id, s.scored_at, p.newlabel, k.category AS newid
FROM model_scores s,
LATERAL (SELECT CAST(list_position(s.logits, list_max(s.logits)) - 1 AS INTEGER) AS newlabel) p
LEFT JOIN category_codes k ON k.model_version = s.model_version AND k.code = p.newlabel
