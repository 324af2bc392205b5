-- Per column of the request export: rows, non-null values and distinct non-null values.
SELECT 'request_id' AS column_name, count(*) AS n_rows, count(request_id) AS n_non_null, count(DISTINCT request_id) AS n_distinct FROM service_requests
UNION ALL
SELECT 'request_type' AS column_name, count(*) AS n_rows, count(request_type) AS n_non_null, count(DISTINCT request_type) AS n_distinct FROM service_requests
UNION ALL
SELECT 'created_at' AS column_name, count(*) AS n_rows, count(created_at) AS n_non_null, count(DISTINCT created_at) AS n_distinct FROM service_requests
UNION ALL
SELECT 'status' AS column_name, count(*) AS n_rows, count(status) AS n_non_null, count(DISTINCT status) AS n_distinct FROM service_requests
UNION ALL
SELECT 'method_received' AS column_name, count(*) AS n_rows, count(method_received) AS n_non_null, count(DISTINCT method_received) AS n_distinct FROM service_requests
UNION ALL
SELECT 'details' AS column_name, count(*) AS n_rows, count(details) AS n_non_null, count(DISTINCT details) AS n_distinct FROM service_requests
UNION ALL
SELECT 'updated_at' AS column_name, count(*) AS n_rows, count(updated_at) AS n_non_null, count(DISTINCT updated_at) AS n_distinct FROM service_requests
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS n_rows, count(loaded_at) AS n_non_null, count(DISTINCT loaded_at) AS n_distinct FROM service_requests
