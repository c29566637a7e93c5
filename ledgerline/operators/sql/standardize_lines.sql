-- include: line_stages
SELECT line_id, source_file, sheet, row_no, vendor, call_date, call_start AT TIME ZONE 'UTC' AS call_start,
       call_end AT TIME ZONE 'UTC' AS call_end, language,
       service_text, minutes, charge, rate_per_minute, call_ref
FROM std
