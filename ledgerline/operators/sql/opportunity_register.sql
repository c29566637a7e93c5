-- include: line_stages
, totals AS (SELECT coalesce(sum(Cost), 0.0) AS total_cost FROM base),
caps AS (
    SELECT coalesce(sum(greatest(0.0, Cost - Minutes * CASE WHEN Modality = 'VRI' THEN 0.90
                                                       WHEN Modality = 'OPI' THEN 0.70
                                                       ELSE CPM END)), 0.0) AS saving
    FROM base
),
sums AS (
    SELECT coalesce(sum(Minutes) FILTER (WHERE Modality = 'VRI'), 0.0) AS vri_minutes,
           sum(Cost) FILTER (WHERE Modality = 'VRI') AS vri_cost,
           coalesce(sum(Minutes) FILTER (WHERE Modality = 'OPI'), 0.0) AS opi_minutes,
           sum(Cost) FILTER (WHERE Modality = 'OPI') AS opi_cost
    FROM base
),
shift AS (
    SELECT CASE WHEN vri_minutes > 0
                THEN greatest(0.0, 0.25 * vri_minutes * (vri_cost / vri_minutes
                     - CASE WHEN opi_minutes > 0 THEN opi_cost / opi_minutes ELSE 0.70 END))
                ELSE 0.0 END AS saving
    FROM sums
),
rows AS (
    SELECT 'rate_normalization' AS scenario, saving AS period_impact FROM caps
    UNION ALL SELECT 'modality_shift', saving FROM shift
    UNION ALL SELECT 'total', (SELECT saving FROM caps) + (SELECT saving FROM shift)
)
SELECT scenario, period_impact,
       CASE WHEN totals.total_cost = 0 THEN 0.0 ELSE period_impact / totals.total_cost * 100.0 END AS pct_of_cost,
       totals.total_cost AS total_actual_cost
FROM rows CROSS JOIN totals
