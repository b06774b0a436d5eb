-- key: component, started_at
-- Series of errors of one component, over all supported log files, with at most ten minutes between neighbours.
WITH files AS (SELECT DISTINCT file_id, run_id FROM upload_files WHERE regexp_extract(file_name, '(\.[^.]*)$', 1) = '.log' AND size_bytes IS NOT NULL),
l AS (SELECT DISTINCT file_id, line_no, line, regexp_extract(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \[((?i:ERROR|FATAL))\]', 1) AS lv FROM log_lines),
t AS (SELECT *, TRY_CAST(substr(line, 1, 19) AS TIMESTAMP) AS seen,
             regexp_replace(substr(line, 23 + length(lv)), '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '') AS rest FROM l WHERE lv <> ''),
e AS (SELECT file_id, run_id, upper(lv) AS level, seen, CASE WHEN regexp_matches(rest, '^\[[^\]]*\]') THEN regexp_extract(rest, '^\[([^\]]*)\]', 1) END AS component
      FROM t JOIN files USING (file_id) WHERE seen IS NOT NULL),
b AS (SELECT *, coalesce(seen - lag(seen) OVER (PARTITION BY component ORDER BY seen) > INTERVAL 10 MINUTE, true) AS apart FROM e),
i AS (SELECT *, sum(apart::INT) OVER (PARTITION BY component ORDER BY seen RANGE UNBOUNDED PRECEDING) AS incident FROM b)
SELECT component, min(seen) AS started_at, max(seen) AS ended_at, count(*) AS lines, count(*) FILTER (level = 'FATAL') AS fatal_lines,
       count(DISTINCT file_id) AS files, count(DISTINCT run_id) AS runs
FROM i GROUP BY component, incident
