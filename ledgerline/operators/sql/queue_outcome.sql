SELECT entry_id,
       CASE WHEN review = 'edit' THEN 'saved_edited' WHEN review = 'approve' THEN 'saved'
            WHEN review IS NULL AND field_confidence >= 0.70 AND data_confidence >= 0.70 THEN 'auto_saved'
            ELSE 'pending' END AS outcome,
       CASE WHEN review = 'edit' THEN edited_mapping
            WHEN review = 'approve' THEN mapping
            WHEN review IS NULL AND field_confidence >= 0.70 AND data_confidence >= 0.70 THEN mapping
       END AS saved_mapping
FROM mapping_queue
