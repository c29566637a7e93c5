-- include: line_stages
, early_lines AS (SELECT * FROM call_lines WHERE loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
e_std AS (
    SELECT line_id, source_file, sheet, row_no, vendor, call_date, call_start, call_end,
           trim(language, E' \t\n\r\f\x0B') AS language, trim(service_text, E' \t\n\r\f\x0B') AS service_text,
           coalesce(minutes, 0.0) AS minutes, coalesce(charge, 0.0) AS charge, call_ref
    FROM early_lines
    WHERE call_date IS NOT NULL AND trim(language, E' \t\n\r\f\x0B') <> ''
      AND lower(trim(language, E' \t\n\r\f\x0B')) <> 'nan'
),
e_ruled AS (
    SELECT e_std.*,
           CASE
             WHEN regexp_matches(lower(service_text), 'vri|video|visual|ipad|tablet|remote') THEN 'VRI'
             WHEN regexp_matches(lower(service_text), 'onsite|on-site|face-to-face|f2f|in-person|travel') THEN 'OnSite'
             WHEN regexp_matches(lower(service_text), 'translation|document|written|localization|proofread') THEN 'Translation'
             WHEN regexp_matches(lower(service_text), 'opi|phone|audio|telephonic|voice|interpretation services') THEN 'OPI'
             ELSE 'UNKNOWN'
           END AS rule_class
    FROM e_std
),
e_cls AS (
    SELECT e_ruled.*, coalesce(a.answer, e_ruled.rule_class) AS modality
    FROM e_ruled LEFT JOIN accepted_answers a
      ON e_ruled.rule_class = 'UNKNOWN' AND lower(e_ruled.service_text) = a.service_key
),
e_surv AS (
    SELECT * FROM e_cls
    QUALIFY row_number() OVER (PARTITION BY lower(trim(source_file)), lower(trim(vendor)), call_date,
                                            lower(language), lower(trim(modality)), round(minutes, 4),
                                            round(charge, 4), call_start, call_end, call_ref
                               ORDER BY sheet, row_no, line_id) = 1
),
e_base AS (
    SELECT strftime(call_date, '%Y-%m') AS Month, vendor AS Vendor, language AS Language, modality AS Modality,
           CAST(sum(CAST(charge AS DECIMAL(20, 6))) AS DOUBLE) AS Cost, CAST(count(*) AS BIGINT) AS Calls
    FROM e_surv
    WHERE NOT (lower(language) = 'unknown' OR call_date IS NULL OR (minutes > 0 AND charge <= 0))
    GROUP BY ALL
)
SELECT coalesce(b.Month, a.Month) AS Month, coalesce(b.Vendor, a.Vendor) AS Vendor,
       coalesce(b.Language, a.Language) AS Language, coalesce(b.Modality, a.Modality) AS Modality,
       coalesce(b.Cost, 0.0) AS cost_before, coalesce(a.Cost, 0.0) AS cost_after,
       coalesce(b.Calls, 0) AS calls_before, coalesce(a.Calls, 0) AS calls_after,
       coalesce(a.Cost, 0.0) - coalesce(b.Cost, 0.0) AS delta_cost
FROM e_base b FULL OUTER JOIN base a
  ON b.Month = a.Month AND b.Vendor = a.Vendor AND b.Language = a.Language AND b.Modality = a.Modality
WHERE b.Month IS NULL OR a.Month IS NULL OR b.Cost <> a.Cost OR b.Calls <> a.Calls
