-- include: line_stages
SELECT Modality, CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE) AS cost FROM base GROUP BY ALL
