-- key: file_id
-- Data-quality profile per supported log file; an empty file is an error.
WITH cf AS (SELECT DISTINCT file_id, file_name, size_bytes FROM upload_files),
files AS (SELECT file_id FROM cf WHERE regexp_extract(file_name, '(\.[^.]*)$', 1) = '.log' AND size_bytes IS NOT NULL),
l AS (SELECT DISTINCT file_id, line_no, line FROM log_lines WHERE length(line) > 0),
t AS (SELECT file_id,
             upper(NULLIF(regexp_extract(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \[((?i:DEBUG|INFO|WARN|ERROR|FATAL))\]', 1), '')) AS lv
      FROM l),
m AS (SELECT file_id, count(*) AS total_lines, count(lv) AS valid_lines,
             count(*) FILTER (WHERE lv = 'DEBUG') AS n_debug, count(*) FILTER (WHERE lv = 'INFO') AS n_info,
             count(*) FILTER (WHERE lv = 'WARN') AS n_warn, count(*) FILTER (WHERE lv = 'ERROR') AS n_error,
             count(*) FILTER (WHERE lv = 'FATAL') AS n_fatal
      FROM t GROUP BY file_id),
z AS (SELECT file_id, coalesce(total_lines, 0) AS total_lines, coalesce(valid_lines, 0) AS valid_lines,
             coalesce(n_debug, 0) AS n_debug, coalesce(n_info, 0) AS n_info, coalesce(n_warn, 0) AS n_warn,
             coalesce(n_error, 0) AS n_error, coalesce(n_fatal, 0) AS n_fatal
      FROM files LEFT JOIN m USING (file_id))
SELECT file_id, total_lines, valid_lines, total_lines - valid_lines AS invalid_lines,
       CASE WHEN total_lines > 0 THEN ((20000 * valid_lines + total_lines) // (2 * total_lines)) / 100.0 END AS valid_pct,
       CASE WHEN total_lines > 0 THEN ((20000 * (total_lines - valid_lines) + total_lines) // (2 * total_lines)) / 100.0 END AS invalid_pct,
       n_debug, n_info, n_warn, n_error, n_fatal,
       CASE WHEN total_lines = 0 THEN 'error' WHEN total_lines > valid_lines THEN 'partial' ELSE 'success' END AS state
FROM z
