WITH steps AS (
    SELECT DISTINCT request_id, activity_id, activity_type, activity_created_at, completed_at
    FROM activities WHERE request_id IN (SELECT request_id FROM service_requests)
), pairs AS (
    SELECT activity_type AS from_type, activity_created_at AS started,
           lead(activity_type) OVER w AS to_type, lead(activity_created_at) OVER w AS next_started
    FROM steps
    WINDOW w AS (PARTITION BY request_id ORDER BY activity_created_at, activity_id NULLS LAST,
                 completed_at NULLS LAST, activity_type)
)
SELECT from_type, to_type, count(*) AS n_transitions,
       avg(date_diff('microsecond', started, next_started) / 3600000000.0) AS avg_hours
FROM pairs WHERE next_started IS NOT NULL
GROUP BY ALL
