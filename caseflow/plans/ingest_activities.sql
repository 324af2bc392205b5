-- Every activity row with its first problem: exact repeat, unknown request, no activity id.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, activity_id, activity_type, outcome, activity_details, activity_created_at, completed_at, loaded_at) AS copy FROM activities
), known AS (SELECT DISTINCT request_id FROM service_requests)
SELECT n.request_id, n.activity_id, n.loaded_at,
       CASE WHEN copy > 1 THEN 'exact_duplicate'
            WHEN k.request_id IS NULL THEN 'orphan_request'
            WHEN n.activity_id IS NULL THEN 'null_activity_id' END AS problem
FROM numbered n LEFT JOIN known k USING (request_id)
