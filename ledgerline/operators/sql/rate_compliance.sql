-- include: line_stages
, card AS (
    SELECT * FROM (SELECT CASE WHEN vendor = 'ANY' THEN NULL ELSE vendor END AS vendor,
                          CASE WHEN modality = 'ANY' THEN NULL ELSE modality END AS modality,
                          CASE WHEN language = 'ANY' THEN NULL ELSE language END AS language,
                          rate_per_minute, language IS NULL AS source_null_language, line_no
                   FROM rate_card)
    QUALIFY row_number() OVER (PARTITION BY vendor, modality, language, source_null_language ORDER BY line_no DESC) = 1
),
usable AS (SELECT * FROM card WHERE NOT source_null_language),
lookup AS (
SELECT c.line_id,
       CASE WHEN e.vendor IS NOT NULL THEN e.rate_per_minute WHEN w.vendor IS NOT NULL THEN w.rate_per_minute END AS rate,
       CASE WHEN e.vendor IS NOT NULL THEN 'exact' WHEN w.vendor IS NOT NULL THEN 'wildcard' ELSE 'none' END AS matched,
       c.minutes * CASE WHEN e.vendor IS NOT NULL THEN e.rate_per_minute
                        WHEN w.vendor IS NOT NULL THEN w.rate_per_minute END AS expected_charge
FROM clean c
LEFT JOIN usable e ON e.language IS NOT NULL AND e.vendor = c.vendor AND e.modality = c.modality AND e.language = c.language
LEFT JOIN usable w ON w.language IS NULL AND w.vendor = c.vendor AND w.modality = c.modality
)
SELECT c.vendor AS Vendor, c.modality AS Modality, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE l.rate IS NULL) AS BIGINT) AS unrated,
       coalesce(CAST(sum(CAST(c.charge AS DECIMAL(20, 6))) FILTER (WHERE l.rate IS NOT NULL) AS DOUBLE), 0.0) AS billed_rated,
       coalesce(CAST(sum(CAST(l.expected_charge AS DECIMAL(20, 6))) FILTER (WHERE l.rate IS NOT NULL) AS DOUBLE), 0.0) AS expected,
       coalesce(CAST(sum(CAST(greatest(c.charge - l.expected_charge, 0.0) AS DECIMAL(20, 6))) FILTER (WHERE l.rate IS NOT NULL) AS DOUBLE), 0.0) AS overbilled,
       CAST(count(*) FILTER (WHERE l.rate IS NOT NULL AND c.charge > l.expected_charge * 1.01) AS BIGINT) AS lines_over
FROM clean c JOIN lookup l USING (line_id)
GROUP BY c.vendor, c.modality
