-- Typed rows of the run-log lines that report texts classified and elapsed seconds.
WITH parsed AS (
    SELECT log_file, line_no,
           TRY_CAST(nullif(regexp_extract(line, 'Blocknum:\s*(\d+)', 1), '') AS BIGINT) AS block_id,
           TRY_CAST(nullif(regexp_extract(line, 'Startrow:\s*(\d+)', 1), '') AS BIGINT) AS start_row,
           TRY_CAST(nullif(regexp_extract(line, 'Endrow:\s*(\d+)', 1), '') AS BIGINT) AS end_row,
           TRY_CAST(nullif(regexp_extract(line, 'Classified texts:\s*(\d+)', 1), '') AS BIGINT) AS n_texts,
           TRY_CAST(nullif(regexp_extract(line, 'Elapsed time:\s*(\d+(\.\d+)?([eE][-+]?\d+)?)', 1), '') AS DOUBLE) AS elapsed_s
    FROM scoring_log
), entries AS (
    SELECT * FROM parsed WHERE n_texts IS NOT NULL AND elapsed_s IS NOT NULL
)
SELECT * FROM entries
