-- key: file_id, line_no
-- Audit format test of each non-empty log line: date, time and a known level at the start.
WITH l AS (SELECT DISTINCT file_id, line_no, line FROM log_lines WHERE length(line) > 0),
t AS (SELECT file_id, line_no,
             regexp_extract(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \[((?i:DEBUG|INFO|WARN|ERROR|FATAL))\]', 1) AS lv
      FROM l)
SELECT file_id, line_no, lv <> '' AS is_valid, upper(NULLIF(lv, '')) AS level FROM t
