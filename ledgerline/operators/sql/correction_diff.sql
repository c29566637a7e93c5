SELECT correction_id, corrected_at AT TIME ZONE 'UTC' AS corrected_at, vendor, field, original_column, corrected_column, source
FROM mapping_corrections WHERE original_column IS DISTINCT FROM corrected_column
