-- include: line_stages
, card AS (
    SELECT CASE WHEN vendor = 'ANY' THEN NULL ELSE vendor END AS vendor,
           CASE WHEN modality = 'ANY' THEN NULL ELSE modality END AS modality,
           CASE WHEN language = 'ANY' THEN NULL ELSE language END AS language,
           rate_per_minute, line_no
    FROM rate_card WHERE language IS NOT NULL
),
latest AS (
    SELECT vendor, modality, language, arg_max(coalesce(rate_per_minute, -1), line_no) AS rate FROM card GROUP BY ALL
),
priced AS (
    SELECT s.*, s.minutes > 0 AND s.charge <= 0 AS unpaid,
           CASE WHEN e.vendor IS NOT NULL THEN e.rate ELSE w.rate END AS rate
    FROM surv s
    LEFT JOIN latest e ON e.vendor = s.vendor AND e.modality = s.modality AND e.language = s.language
    LEFT JOIN latest w ON w.vendor = s.vendor AND w.modality = s.modality AND w.language IS NULL
    WHERE lower(s.language) <> 'unknown'
)
SELECT strftime(call_date, '%Y-%m') AS Month, vendor AS Vendor, language AS Language, modality AS Modality,
       coalesce(CAST(sum(CAST(charge AS DECIMAL(20, 6))) FILTER (NOT unpaid) AS DOUBLE), 0.0) AS billed_cost,
       coalesce(CAST(sum(CAST(minutes * rate AS DECIMAL(20, 6))) FILTER (unpaid AND rate > 0) AS DOUBLE), 0.0) AS recovered_cost,
       count(*) FILTER (unpaid AND rate > 0) AS recovered_calls,
       count(*) FILTER (unpaid AND coalesce(rate, 0) <= 0) AS unpriced_calls
FROM priced GROUP BY ALL
