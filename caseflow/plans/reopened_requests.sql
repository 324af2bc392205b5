WITH versions AS (
    SELECT DISTINCT request_id, updated_at, loaded_at, status, request_type FROM service_requests
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY request_id
        ORDER BY updated_at NULLS LAST, loaded_at NULLS LAST, status NULLS LAST, request_type NULLS LAST) AS n
    FROM versions
), latest AS (
    SELECT request_id, max(n) AS n FROM numbered GROUP BY request_id
)
SELECT CAST(date_trunc('month', v.updated_at) AS DATE) AS month, l.request_type,
       count(DISTINCT v.request_id) AS n_requests
FROM numbered v
JOIN numbered p ON p.request_id = v.request_id AND p.n = v.n - 1 AND p.status = 'Closed'
JOIN latest m ON m.request_id = v.request_id
JOIN numbered l ON l.request_id = m.request_id AND l.n = m.n
WHERE v.status IN ('Open', 'In Progress')
GROUP BY ALL
