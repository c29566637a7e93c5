-- include: line_stages
SELECT (SELECT CAST(count(*) AS BIGINT) FROM std) AS input_records,
       (SELECT CAST(count(*) AS BIGINT) FROM std) - (SELECT count(*) FROM surv) AS duplicates_removed,
       (SELECT CAST(count(*) AS BIGINT) FROM flagged WHERE qa_status = 'FLAGGED') AS flagged,
       (SELECT CAST(count(*) AS BIGINT) FROM flagged WHERE qa_status = 'QUARANTINED') AS quarantined,
       (SELECT CAST(count(*) AS BIGINT) FROM flagged WHERE qa_status <> 'QUARANTINED') AS output_records,
       (SELECT mean_rate FROM stats) AS mean_rate,
       (SELECT std_rate FROM stats) AS std_rate
