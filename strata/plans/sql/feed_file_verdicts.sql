SELECT file_name, data_lines, rows_rejected,
       CASE WHEN rows_rejected <= 10 THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN rows_rejected <= 10 THEN data_lines - rows_rejected ELSE 0 END AS rows_loaded
FROM feed_files
