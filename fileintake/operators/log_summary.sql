-- key: file_id
-- Per supported log file: non-empty lines and the five level counts by first bracketed tag.
WITH cf AS (SELECT DISTINCT file_id, file_name, size_bytes FROM upload_files),
files AS (SELECT file_id FROM cf WHERE regexp_extract(file_name, '(\.[^.]*)$', 1) = '.log' AND size_bytes IS NOT NULL),
l AS (SELECT DISTINCT file_id, line_no, line FROM log_lines WHERE length(line) > 0),
t AS (SELECT file_id, upper(NULLIF(regexp_extract(line, '\[([A-Za-z0-9_]+)\]', 1), '')) AS tag FROM l),
m AS (SELECT file_id, count(*) AS total_lines,
             count(*) FILTER (WHERE tag = 'DEBUG') AS n_debug, count(*) FILTER (WHERE tag = 'INFO') AS n_info,
             count(*) FILTER (WHERE tag = 'WARN') AS n_warn, count(*) FILTER (WHERE tag = 'ERROR') AS n_error,
             count(*) FILTER (WHERE tag = 'FATAL') AS n_fatal
      FROM t GROUP BY file_id)
SELECT file_id, coalesce(total_lines, 0) AS total_lines, coalesce(n_debug, 0) AS n_debug, coalesce(n_info, 0) AS n_info,
       coalesce(n_warn, 0) AS n_warn, coalesce(n_error, 0) AS n_error, coalesce(n_fatal, 0) AS n_fatal
FROM files LEFT JOIN m USING (file_id)
