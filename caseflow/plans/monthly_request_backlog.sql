WITH current AS (
    SELECT request_id, request_type, created_at FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, loaded_at DESC, 
        request_type DESC NULLS LAST, created_at DESC NULLS LAST) = 1
), last AS (
    SELECT request_id, completed_at FROM activities
    QUALIFY row_number() OVER (PARTITION BY request_id
        ORDER BY activity_id DESC NULLS FIRST, completed_at DESC NULLS FIRST) = 1
), dated AS (
    SELECT request_type, created_at,
           CASE WHEN completed_at IS NOT NULL THEN greatest(created_at, completed_at) END AS resolved_at
    FROM current LEFT JOIN last USING (request_id) WHERE created_at IS NOT NULL
), spans AS (
    SELECT request_type, date_trunc('month', min(created_at)) AS first_month,
           (SELECT date_trunc('month', max(greatest(created_at, resolved_at))) FROM dated) AS last_month
    FROM dated GROUP BY request_type
), months AS (
    SELECT request_type, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
)
SELECT m.request_type, m.month,
       count(*) FILTER (WHERE date_trunc('month', d.created_at) = m.month) AS n_opened,
       count(*) FILTER (WHERE date_trunc('month', d.resolved_at) = m.month) AS n_resolved,
       count(*) FILTER (WHERE d.created_at < m.month + INTERVAL 1 MONTH
           AND (d.resolved_at IS NULL OR d.resolved_at >= m.month + INTERVAL 1 MONTH)) AS n_open
FROM months m JOIN dated d ON d.request_type IS NOT DISTINCT FROM m.request_type
GROUP BY ALL
