-- include: line_stages
, total AS (SELECT sum(Cost) AS t FROM base),
vendors AS (
    SELECT Vendor AS name, CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE) AS cost FROM base GROUP BY Vendor
),
classes AS (
    SELECT Modality AS name, CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE) AS cost FROM base GROUP BY Modality
),
ranked AS (
    SELECT 'vendor' AS kind, CAST(row_number() OVER (ORDER BY cost DESC, name) AS INTEGER) AS rank, name, cost
    FROM vendors
    UNION ALL
    SELECT 'modality' AS kind, CAST(row_number() OVER (ORDER BY cost DESC, name) AS INTEGER) AS rank, name, cost
    FROM classes
)
SELECT kind, rank, name, cost, CASE WHEN total.t = 0 THEN 0.0 ELSE cost / total.t * 100.0 END AS share_pct
FROM ranked CROSS JOIN total
WHERE (kind = 'vendor' AND rank <= 2) OR (kind = 'modality' AND rank = 1)
