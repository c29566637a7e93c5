-- Month pairing and price / volume / mix effects over the baseline CTE.
, months AS (SELECT Month, row_number() OVER (ORDER BY Month) AS idx FROM (SELECT DISTINCT Month FROM base)),
pairs AS (
    SELECT p.Month AS prior_month, c.Month AS current_month, c.idx AS pair
    FROM months p JOIN months c ON c.idx = p.idx + 1
),
prior_rows AS (
    SELECT pairs.pair, b.Vendor, b.Language, b.Modality, b.Minutes, b.Cost, b.CPM
    FROM base b JOIN pairs ON b.Month = pairs.prior_month
),
current_rows AS (
    SELECT pairs.pair, b.Vendor, b.Language, b.Modality, b.Minutes, b.Cost, b.CPM
    FROM base b JOIN pairs ON b.Month = pairs.current_month
),
joined AS (
    SELECT coalesce(p.pair, c.pair) AS pair,
           coalesce(p.Vendor, c.Vendor) AS Vendor,
           coalesce(p.Language, c.Language) AS Language,
           coalesce(p.Modality, c.Modality) AS Modality,
           coalesce(p.Minutes, 0.0) AS minutes_p, coalesce(c.Minutes, 0.0) AS minutes_c,
           coalesce(p.Cost, 0.0) AS cost_p, coalesce(c.Cost, 0.0) AS cost_c,
           coalesce(p.CPM, 0.0) AS cpm_p, coalesce(c.CPM, 0.0) AS cpm_c
    FROM prior_rows p FULL OUTER JOIN current_rows c
      ON p.pair = c.pair AND p.Vendor = c.Vendor AND p.Language = c.Language AND p.Modality = c.Modality
),
pvm AS (
    SELECT pairs.prior_month || ' -> ' || pairs.current_month AS period, Vendor, Language, Modality,
           minutes_p, minutes_c, cost_p, cost_c, cpm_p, cpm_c,
           (cpm_c - cpm_p) * minutes_c AS price_effect,
           (minutes_c - minutes_p) * cpm_p AS volume_effect,
           (cost_c - cost_p) - (cpm_c - cpm_p) * minutes_c - (minutes_c - minutes_p) * cpm_p AS mix_effect,
           cost_c - cost_p AS total_variance
    FROM joined JOIN pairs USING (pair)
)
