-- include: line_stages, pvm_stages
SELECT period, split_part(period, ' -> ', 1) AS prior_month, split_part(period, ' -> ', 2) AS current_month,
       sum(price_effect) AS price_effect, sum(volume_effect) AS volume_effect,
       sum(mix_effect) AS mix_effect, sum(total_variance) AS total_variance
FROM pvm GROUP BY period
