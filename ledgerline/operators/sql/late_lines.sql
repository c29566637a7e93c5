-- include: line_stages
SELECT vendor, strftime(call_date, '%Y-%m') AS Month, CAST(count(*) AS BIGINT) AS late_lines,
       CAST(sum(CAST(charge AS DECIMAL(20, 6))) AS DOUBLE) AS late_cost,
       CAST(max(months_late) AS INTEGER) AS max_months_late
FROM (SELECT *, (year(loaded_at AT TIME ZONE 'UTC') * 12 + month(loaded_at AT TIME ZONE 'UTC'))
                - (year(call_date) * 12 + month(call_date)) - 1 AS months_late FROM std)
WHERE months_late >= 1
GROUP BY ALL
