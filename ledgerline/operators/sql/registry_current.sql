SELECT registry_key, vendor, columns_signature, columns, mapping, field_confidence, data_confidence,
       source, saved_at AT TIME ZONE 'UTC' AS saved_at, versions
FROM (SELECT *, CAST(count(*) OVER (PARTITION BY registry_key) AS BIGINT) AS versions FROM mapping_registry)
QUALIFY row_number() OVER (PARTITION BY registry_key
                           ORDER BY saved_at DESC, field_confidence DESC, data_confidence DESC, source ASC) = 1
