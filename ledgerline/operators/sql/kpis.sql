-- include: line_stages
SELECT e.n AS extracted, c.n AS clean,
       CASE WHEN e.n = 0 THEN 0.0 ELSE c.n / e.n * 100.0 END AS quality_pct,
       w.n AS with_cost,
       CASE WHEN e.n = 0 THEN 0.0 ELSE w.n / e.n * 100.0 END AS coverage_pct,
       b.n AS baseline_rows
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM std) e,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM clean) c,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM std WHERE charge > 0) w,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM base) b
