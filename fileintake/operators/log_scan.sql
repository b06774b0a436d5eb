-- key: file_id, line_no
-- Non-empty log lines tagged with their first bracketed word, upper-cased.
WITH l AS (SELECT DISTINCT file_id, line_no, line FROM log_lines WHERE length(line) > 0),
t AS (SELECT file_id, line_no, upper(NULLIF(regexp_extract(line, '\[([A-Za-z0-9_]+)\]', 1), '')) AS tag FROM l)
SELECT file_id, line_no, tag,
       CASE WHEN tag IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL') THEN tag END AS level
FROM t
