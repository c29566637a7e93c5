SELECT vendor_filter, CAST(row_number() OVER (PARTITION BY vendor_filter ORDER BY corrected_at DESC, correction_id DESC) AS INTEGER) AS rank,
       correction_id, corrected_at AT TIME ZONE 'UTC' AS corrected_at, vendor, field, original_column, corrected_column
FROM mapping_corrections, (VALUES ('All'), ('Meridian')) AS runs(vendor_filter)
WHERE original_column IS DISTINCT FROM corrected_column AND vendor_filter IN ('All', vendor)
QUALIFY rank <= 50
