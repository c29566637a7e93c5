-- include: line_stages
, sums AS (
    SELECT coalesce(sum(Minutes) FILTER (WHERE Modality = 'VRI'), 0.0) AS vri_minutes,
           sum(Cost) FILTER (WHERE Modality = 'VRI') AS vri_cost,
           coalesce(sum(Minutes) FILTER (WHERE Modality = 'OPI'), 0.0) AS opi_minutes,
           sum(Cost) FILTER (WHERE Modality = 'OPI') AS opi_cost,
           coalesce(sum(Cost), 0.0) AS total_cost
    FROM base
),
cpms AS (
    SELECT *, CASE WHEN vri_minutes > 0 THEN vri_cost / vri_minutes END AS vri_cpm,
           CASE WHEN opi_minutes > 0 THEN opi_cost / opi_minutes ELSE 0.70 END AS opi_cpm
    FROM sums
),
saved AS (
    SELECT *, CASE WHEN vri_minutes > 0 THEN greatest(0.0, 0.25 * vri_minutes * (vri_cpm - opi_cpm))
                   ELSE 0.0 END AS saving
    FROM cpms
)
SELECT vri_minutes, vri_cpm, opi_cpm, saving,
       CASE WHEN total_cost = 0 THEN 0.0 ELSE saving / total_cost * 100.0 END AS pct_of_cost
FROM saved
