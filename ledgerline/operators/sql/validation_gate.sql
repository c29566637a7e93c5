-- include: line_stages
, expected AS (
    SELECT coalesce(CAST(sum(CAST(charge AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS cost,
           coalesce(CAST(sum(CAST(minutes AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS minutes,
           CAST(count(*) AS DOUBLE) AS calls FROM clean
),
actual AS (
    SELECT coalesce(CAST(sum(CAST(Cost AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS cost,
           coalesce(CAST(sum(CAST(Minutes AS DECIMAL(20, 6))) AS DOUBLE), 0.0) AS minutes,
           CAST(coalesce(sum(Calls), 0) AS DOUBLE) AS calls FROM base
)
SELECT 'cost' AS check_name, e.cost AS expected, a.cost AS actual, abs(e.cost - a.cost) <= 0.01 AS passed FROM expected e, actual a
UNION ALL SELECT 'minutes', e.minutes, a.minutes, abs(e.minutes - a.minutes) <= 0.01 FROM expected e, actual a
UNION ALL SELECT 'calls', e.calls, a.calls, e.calls = a.calls FROM expected e, actual a
