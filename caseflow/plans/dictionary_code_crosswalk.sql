-- Per class name after merges: its code in the older and the current dictionary.
WITH named AS (
    SELECT coalesce(m.target_type, k.category) AS category, k.model_version, k.code
    FROM category_codes k LEFT JOIN type_merges m ON m.source_type = k.category
    WHERE k.model_version IN ('v1', 'v2')
)
SELECT category, min(code) FILTER (WHERE model_version = 'v1') AS v1_code,
       min(code) FILTER (WHERE model_version = 'v2') AS v2_code
FROM named GROUP BY category
