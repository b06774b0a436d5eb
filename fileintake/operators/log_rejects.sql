-- key: file_id, line_no
-- Quarantine of malformed log lines, numbered among each file's rejects.
WITH l AS (SELECT DISTINCT file_id, line_no, line FROM log_lines WHERE length(line) > 0),
b AS (SELECT * FROM l
      WHERE NOT regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \[(?i:DEBUG|INFO|WARN|ERROR|FATAL)\]'))
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS reject_no, line_no,
       'Invalid format: ' || substring(line, 1, 31) || '...' AS message, substring(line, 1, 51) AS excerpt
FROM b
