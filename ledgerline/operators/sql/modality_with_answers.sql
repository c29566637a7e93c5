WITH texts AS (
    SELECT DISTINCT service_text, lower(trim(service_text, E' \t\n\r\f\x0B')) AS t FROM call_lines
),
ruled AS (
    SELECT service_text, t,
           CASE
             WHEN regexp_matches(t, 'vri|video|visual|ipad|tablet|remote') THEN 'VRI'
             WHEN regexp_matches(t, 'onsite|on-site|face-to-face|f2f|in-person|travel') THEN 'OnSite'
             WHEN regexp_matches(t, 'translation|document|written|localization|proofread') THEN 'Translation'
             WHEN regexp_matches(t, 'opi|phone|audio|telephonic|voice|interpretation services') THEN 'OPI'
             ELSE 'UNKNOWN'
           END AS rule_class
    FROM texts
),
accepted AS (
    SELECT service_key, trim(answer, E' \t\n\r\f\x0B') AS answer FROM service_answers
    WHERE trim(answer, E' \t\n\r\f\x0B') IN ('OPI', 'VRI', 'OnSite', 'Translation')
)
SELECT ruled.service_text, coalesce(a.answer, ruled.rule_class) AS modality,
       a.answer IS NOT NULL AS answered
FROM ruled LEFT JOIN accepted a ON ruled.rule_class = 'UNKNOWN' AND ruled.t = a.service_key
