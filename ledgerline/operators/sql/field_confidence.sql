-- include: intake_stages, header_stages, mapping_stages
SELECT file_path, sheet, CAST(len(map_keys(mapping)) AS INTEGER) AS fields,
       ((CASE WHEN mapping['date'] IS NOT NULL THEN 1 ELSE 0 END)
        + (CASE WHEN mapping['language'] IS NOT NULL THEN 1 ELSE 0 END)
        + (CASE WHEN mapping['minutes'] IS NOT NULL THEN 1 ELSE 0 END)
        + (CASE WHEN mapping['charge'] IS NOT NULL THEN 1 ELSE 0 END)) / 4.0 AS field_confidence
FROM sheet_maps
