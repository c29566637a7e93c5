WITH candidates AS (
    SELECT registry_key, vendor, columns_signature, mapping, source, saved_at, 0 AS from_queue,
           CAST(NULL AS BIGINT) AS entry, field_confidence, data_confidence
    FROM mapping_registry
    UNION ALL
    SELECT vendor || '::' || columns_signature, vendor, columns_signature,
           CASE WHEN review = 'edit' THEN edited_mapping ELSE mapping END, 'approved', reviewed_at, 1,
           entry_id, field_confidence, data_confidence
    FROM mapping_queue WHERE review IN ('approve', 'edit')
)
SELECT registry_key, vendor, columns_signature, mapping, source, saved_at AT TIME ZONE 'UTC' AS saved_at FROM candidates
QUALIFY row_number() OVER (PARTITION BY registry_key
                           ORDER BY saved_at DESC NULLS LAST, from_queue DESC, entry DESC NULLS LAST,
                                    field_confidence DESC, data_confidence DESC, source ASC) = 1
