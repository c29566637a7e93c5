SELECT file_path,
       (suffix(lower(regexp_extract(file_path, '[^/]*$')), '.xlsx')
        OR suffix(lower(regexp_extract(file_path, '[^/]*$')), '.xls')
        OR suffix(lower(regexp_extract(file_path, '[^/]*$')), '.csv'))
       AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '~$') AS kept
FROM (SELECT DISTINCT file_path FROM sheet_lines)
