-- include: line_stages
SELECT issue, lines,
       CAST(row_number() OVER (ORDER BY lines DESC, issue ASC) AS INTEGER) AS rank
FROM (SELECT issue, CAST(count(*) AS BIGINT) AS lines
      FROM (SELECT unnest(issues) AS issue FROM flagged) GROUP BY issue)
