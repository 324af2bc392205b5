SELECT CAST(date_trunc('week', activity_created_at) AS DATE) AS week_start, activity_type,
       count(*) AS n_activities,
       CAST(count(*) FILTER (WHERE completed_at IS NULL) AS DOUBLE) / count(*) AS unfinished_share
FROM (SELECT DISTINCT * FROM activities)
GROUP BY ALL
