WITH pending AS (
    SELECT *, list_sort(map_entries(mapping)) AS entries FROM mapping_queue
    WHERE CASE WHEN review = 'edit' THEN 'saved_edited' WHEN review = 'approve' THEN 'saved'
               WHEN review IS NULL AND field_confidence >= 0.70 AND data_confidence >= 0.70 THEN 'auto_saved'
               ELSE 'pending' END = 'pending'
)
SELECT vendor, columns_signature, map_from_entries(entries) AS mapping, CAST(count(*) AS BIGINT) AS entries,
       min(queued_at) AT TIME ZONE 'UTC' AS first_queued_at, list_sort(list(entry_id)) AS entry_ids
FROM pending GROUP BY vendor, columns_signature, entries
