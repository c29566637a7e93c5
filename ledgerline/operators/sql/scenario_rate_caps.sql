-- include: line_stages
SELECT saving, total_cost, CASE WHEN total_cost = 0 THEN 0.0 ELSE saving / total_cost * 100.0 END AS pct_of_cost
FROM (SELECT coalesce(sum(greatest(0.0, Cost - Minutes * CASE WHEN Modality = 'VRI' THEN 0.90
                                                          WHEN Modality = 'OPI' THEN 0.70
                                                          ELSE CPM END)), 0.0) AS saving,
             coalesce(sum(Cost), 0.0) AS total_cost
      FROM base)
