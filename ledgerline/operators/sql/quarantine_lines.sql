-- include: line_stages
SELECT line_id, source_file, vendor, call_date, language, minutes, charge, issues
FROM flagged WHERE qa_status = 'QUARANTINED'
