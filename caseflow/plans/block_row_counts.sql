-- Rows, distinct requests and running total per supplied scoring block.
SELECT block_id, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests,
       sum(count(*)) OVER (ORDER BY block_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_rows
FROM model_scores GROUP BY block_id
