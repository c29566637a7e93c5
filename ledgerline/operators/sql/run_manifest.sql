-- include: line_stages
SELECT (SELECT CAST(count(DISTINCT source_file) AS BIGINT) FROM std) AS files_processed,
       CAST(count(*) AS BIGINT) AS total_records,
       coalesce(CAST(sum(CAST(charge AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS total_spend,
       coalesce(CAST(sum(CAST(minutes AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS total_minutes,
       CASE WHEN count(*) > 0 THEN 'COMPLETE' ELSE 'EMPTY' END AS status
FROM clean
