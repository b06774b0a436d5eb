-- key: level, component, pattern
-- Errors of supported log files by level, component and message with numbers replaced by '#'.
WITH files AS (SELECT DISTINCT file_id, run_id FROM upload_files WHERE regexp_extract(file_name, '(\.[^.]*)$', 1) = '.log' AND size_bytes IS NOT NULL),
l AS (SELECT DISTINCT file_id, line_no, line, regexp_extract(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \[((?i:DEBUG|INFO|WARN|ERROR|FATAL))\]', 1) AS lv FROM log_lines),
t AS (SELECT *, upper(lv) AS level, TRY_CAST(substr(line, 1, 19) AS TIMESTAMP) AS seen,
             regexp_replace(substr(line, 23 + length(lv)), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS rest FROM l WHERE lv <> ''),
e AS (SELECT *, CASE WHEN regexp_matches(rest, '^\[[^\]]*\]') THEN regexp_extract(rest, '^\[([^\]]*)\]', 1) END AS component,
             regexp_replace(rest, '^\[[^\]]*\]', '') AS message FROM t),
p AS (SELECT level, component, regexp_replace(regexp_replace(message, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]+', '#', 'g') AS pattern, file_id, run_id, seen
      FROM e JOIN files USING (file_id) WHERE level IN ('ERROR', 'FATAL'))
SELECT level, component, pattern, count(*) AS lines, count(DISTINCT file_id) AS files, count(DISTINCT run_id) AS runs,
       min(seen) AS first_seen, max(seen) AS last_seen
FROM p GROUP BY level, component, pattern
