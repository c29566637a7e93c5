SELECT service_text,
       CASE
         WHEN regexp_matches(t, 'vri|video|visual|ipad|tablet|remote') THEN 'VRI'
         WHEN regexp_matches(t, 'onsite|on-site|face-to-face|f2f|in-person|travel') THEN 'OnSite'
         WHEN regexp_matches(t, 'translation|document|written|localization|proofread') THEN 'Translation'
         WHEN regexp_matches(t, 'opi|phone|audio|telephonic|voice|interpretation services') THEN 'OPI'
         ELSE 'UNKNOWN'
       END AS modality
FROM (SELECT DISTINCT service_text, lower(trim(service_text, E' \t\n\r\f\x0B')) AS t FROM call_lines)
