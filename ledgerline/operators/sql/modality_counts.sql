-- include: line_stages
SELECT c.modality, CAST(coalesce(n.lines, 0) AS BIGINT) AS lines
FROM (VALUES ('OPI'), ('VRI'), ('OnSite'), ('Translation'), ('UNKNOWN')) AS c(modality)
LEFT JOIN (SELECT modality, count(*) AS lines FROM cls GROUP BY modality) n USING (modality)
