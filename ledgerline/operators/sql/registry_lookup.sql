-- include: intake_stages, header_stages
, sheet_texts AS (
    SELECT file_path, sheet, list(h) AS texts,
           substring(sha256(array_to_string(list_sort(list(lower(h))), '|')), 1, 16) AS signature
    FROM header_cells GROUP BY file_path, sheet
),
current_registry AS (
    SELECT registry_key, mapping FROM mapping_registry
    QUALIFY row_number() OVER (PARTITION BY registry_key
                               ORDER BY saved_at DESC, field_confidence DESC, data_confidence DESC, source ASC) = 1
),
looked AS (
    SELECT t.file_path, t.sheet, t.texts,
           replace(split_part(split_part(regexp_extract(t.file_path, '[^/]*$'), ' ', 1), '-', 1), '_', '')
             || '::' || t.signature AS registry_key
    FROM sheet_texts t
)
SELECT l.file_path, l.sheet, l.registry_key, r.registry_key IS NOT NULL AS found,
       coalesce(r.registry_key IS NOT NULL
                AND coalesce(list_bool_and(list_transform(map_values(r.mapping), lambda v: list_contains(l.texts, v))), true)
                AND coalesce(list_bool_and(list_transform(map_keys(r.mapping),
                      lambda k: list_contains(['date', 'language', 'minutes', 'charge', 'rate', 'modality'], k))), true),
                false) AS valid,
       CASE WHEN r.registry_key IS NOT NULL
                 AND coalesce(list_bool_and(list_transform(map_values(r.mapping), lambda v: list_contains(l.texts, v))), true)
                 AND coalesce(list_bool_and(list_transform(map_keys(r.mapping),
                       lambda k: list_contains(['date', 'language', 'minutes', 'charge', 'rate', 'modality'], k))), true)
            THEN r.mapping END AS mapping
FROM looked l LEFT JOIN current_registry r USING (registry_key)
