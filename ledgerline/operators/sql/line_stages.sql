-- Stages of a line run in plain SQL: standardised lines, service class,
-- duplicate survivors, rate statistics, quality flags, clean lines and the
-- monthly baseline. Other reference queries select from these.
std AS (
    SELECT line_id, source_file, sheet, row_no, vendor, call_date, call_start, call_end,
           trim(language, E' \t\n\r\f\x0B') AS language,
           trim(service_text, E' \t\n\r\f\x0B') AS service_text,
           coalesce(minutes, 0.0) AS minutes,
           coalesce(charge, 0.0) AS charge,
           CASE WHEN coalesce(minutes, 0.0) > 0 THEN coalesce(charge, 0.0) / coalesce(minutes, 0.0)
                ELSE 0.0 END AS rate_per_minute,
           call_ref, loaded_at
    FROM call_lines
    WHERE call_date IS NOT NULL
      AND trim(language, E' \t\n\r\f\x0B') IS NOT NULL
      AND trim(language, E' \t\n\r\f\x0B') <> ''
      AND lower(trim(language, E' \t\n\r\f\x0B')) <> 'nan'
),
accepted_answers AS (
    SELECT service_key, trim(answer, E' \t\n\r\f\x0B') AS answer
    FROM service_answers
    WHERE trim(answer, E' \t\n\r\f\x0B') IN ('OPI', 'VRI', 'OnSite', 'Translation')
),
ruled AS (
    SELECT std.*,
           CASE
             WHEN regexp_matches(lower(service_text), 'vri|video|visual|ipad|tablet|remote') THEN 'VRI'
             WHEN regexp_matches(lower(service_text), 'onsite|on-site|face-to-face|f2f|in-person|travel') THEN 'OnSite'
             WHEN regexp_matches(lower(service_text), 'translation|document|written|localization|proofread') THEN 'Translation'
             WHEN regexp_matches(lower(service_text), 'opi|phone|audio|telephonic|voice|interpretation services') THEN 'OPI'
             ELSE 'UNKNOWN'
           END AS rule_class
    FROM std
),
cls AS (
    SELECT ruled.* EXCLUDE (rule_class),
           coalesce(a.answer, ruled.rule_class) AS modality,
           a.answer IS NOT NULL AS answered
    FROM ruled
    LEFT JOIN accepted_answers a
      ON ruled.rule_class = 'UNKNOWN' AND lower(ruled.service_text) = a.service_key
),
dup_ranked AS (
    SELECT cls.*,
           row_number() OVER (PARTITION BY lower(trim(source_file)), lower(trim(vendor)), call_date,
                                           lower(language), lower(trim(modality)), round(minutes, 4),
                                           round(charge, 4), call_start, call_end, call_ref
                              ORDER BY sheet, row_no, line_id) AS rn,
           count(*) OVER (PARTITION BY lower(trim(source_file)), lower(trim(vendor)), call_date,
                                       lower(language), lower(trim(modality)), round(minutes, 4),
                                       round(charge, 4), call_start, call_end, call_ref) AS copies
    FROM cls
),
surv AS (SELECT * EXCLUDE (rn) FROM dup_ranked WHERE rn = 1),
stats AS (
    SELECT CAST(count(*) AS BIGINT) AS n, avg(rate_per_minute) AS mean_rate,
           stddev_samp(rate_per_minute) AS std_rate
    FROM std WHERE minutes > 0 AND charge > 0
),
issued AS (
    SELECT surv.*,
           list_filter([
             CASE WHEN minutes <= 0 THEN 'ZERO_NEGATIVE_DURATION' END,
             CASE WHEN minutes > 240 THEN 'EXCESSIVE_DURATION' END,
             CASE WHEN minutes > 0 AND charge > 0 AND coalesce(stats.std_rate, 0) > 0
                       AND abs(rate_per_minute - stats.mean_rate) / stats.std_rate > 3.0 THEN 'RATE_OUTLIER' END,
             CASE WHEN minutes > 0 AND charge > 0 AND rate_per_minute < 0.10 THEN 'LOW_RATE' END,
             CASE WHEN minutes > 0 AND charge > 0 AND rate_per_minute >= 0.10 AND rate_per_minute > 5.0
                       AND NOT contains(lower(modality), 'onsite') THEN 'HIGH_RATE' END,
             CASE WHEN lower(language) = 'unknown' THEN 'MISSING_LANGUAGE' END,
             CASE WHEN call_date IS NULL THEN 'MISSING_DATE' END,
             CASE WHEN minutes > 0 AND charge <= 0 THEN 'MISSING_COST' END
           ], lambda x: x IS NOT NULL) AS issues
    FROM surv CROSS JOIN stats
),
flagged AS (
    SELECT issued.*,
           CASE WHEN lower(language) = 'unknown' OR call_date IS NULL OR (minutes > 0 AND charge <= 0)
                  THEN 'QUARANTINED'
                WHEN len(issues) > 0 THEN 'FLAGGED'
                ELSE 'CLEAN' END AS qa_status,
           (CASE WHEN minutes > 0 AND charge = 0 THEN 0.5 ELSE 1.0 END)
             * (CASE WHEN len(issues) > 0 THEN 0.5 ELSE 1.0 END) AS confidence_score
    FROM issued
),
clean AS (
    SELECT * FROM surv
    WHERE NOT (lower(language) = 'unknown' OR call_date IS NULL OR (minutes > 0 AND charge <= 0))
),
base_sums AS (
    SELECT strftime(call_date, '%Y-%m') AS Month, vendor AS Vendor, language AS Language,
           modality AS Modality,
           CAST(sum(CAST(minutes AS DECIMAL(20, 6))) AS DOUBLE) AS Minutes,
           CAST(sum(CAST(charge AS DECIMAL(20, 6))) AS DOUBLE) AS Cost,
           CAST(count(*) AS BIGINT) AS Calls
    FROM clean
    GROUP BY ALL
),
base AS (
    SELECT Month, Vendor, Language, Modality, Minutes, Cost, Calls,
           CASE WHEN Minutes = 0 THEN 0.0 ELSE Cost / Minutes END AS CPM,
           CASE WHEN Calls = 0 THEN 0.0 ELSE Minutes / Calls END AS Avg_Call_Length
    FROM base_sums
)
