-- include: line_stages, pvm_stages
SELECT period, rank, Vendor, Language, Modality, price_effect, volume_effect, mix_effect, total_variance
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY period
                                         ORDER BY abs(total_variance) DESC, Vendor, Language, Modality)
                     AS INTEGER) AS rank FROM pvm)
WHERE rank <= 5
