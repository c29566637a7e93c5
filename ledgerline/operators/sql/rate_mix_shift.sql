-- include: line_stages
, grouped AS (
    SELECT strftime(call_date, '%Y-%m') AS month, lower(trim(language)) AS language, modality,
           CAST(sum(CAST(minutes AS DECIMAL(20, 6))) AS DOUBLE) AS minutes,
           CAST(sum(CAST(charge AS DECIMAL(20, 6))) AS DOUBLE) AS cost
    FROM clean WHERE minutes > 0 GROUP BY ALL
),
totals AS (
    SELECT month, sum(minutes) AS minutes, sum(cost) AS cost, lead(month) OVER (ORDER BY month) AS next_month
    FROM grouped GROUP BY month
),
sides AS (
    SELECT t.month AS prior_month, t.next_month, g.language, g.modality,
           coalesce(max(g.minutes) FILTER (g.month = t.month), 0.0) / max(t.minutes) AS share_p,
           coalesce(max(g.minutes) FILTER (g.month = t.next_month), 0.0) / max(n.minutes) AS share_c,
           max(g.cost / g.minutes) FILTER (g.month = t.month) AS cpm_p,
           max(g.cost / g.minutes) FILTER (g.month = t.next_month) AS cpm_c,
           max(t.cost / t.minutes) AS average_p
    FROM totals t JOIN totals n ON n.month = t.next_month JOIN grouped g ON g.month IN (t.month, t.next_month)
    GROUP BY ALL
),
filled AS (
    SELECT * REPLACE (coalesce(cpm_p, cpm_c) AS cpm_p, coalesce(cpm_c, cpm_p) AS cpm_c) FROM sides
)
SELECT prior_month || ' -> ' || next_month AS period, language, modality, share_p, share_c, cpm_p, cpm_c,
       round((share_c - share_p) * (cpm_p - average_p), 8) AS mix_effect,
       round(share_c * (cpm_c - cpm_p), 8) AS rate_effect
FROM filled
