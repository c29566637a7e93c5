-- include: line_stages
, per_language AS (
    SELECT Language, CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE) AS cost,
           CAST(sum(CAST(Minutes AS DECIMAL(20, 6))) AS DOUBLE) AS minutes,
           CAST(sum(Calls) AS BIGINT) AS calls
    FROM base GROUP BY Language
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY cost DESC, Language ASC) AS INTEGER) AS rank
    FROM per_language
)
SELECT Language, rank, cost, minutes, calls,
       CASE WHEN t.total = 0 THEN 0.0 ELSE cost / t.total * 100.0 END AS pct_of_cost,
       CASE WHEN minutes > 0 THEN cost / minutes ELSE 0.0 END AS cpm
FROM ranked CROSS JOIN (SELECT sum(cost) AS total FROM per_language) t
WHERE rank <= 10
