-- key: file_id
-- Supported files with content: how many hold the same content, and the first of them uploaded.
WITH f AS (SELECT DISTINCT file_id, run_id, uploaded_at, regexp_extract(file_name, '(\.[^.]*)$', 1) AS ext FROM upload_files WHERE size_bytes IS NOT NULL),
c AS (
  SELECT file_id, '.csv' AS ext, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS content
  FROM (SELECT DISTINCT file_id, line_no, line FROM csv_lines) GROUP BY file_id
  UNION ALL
  SELECT file_id, '.log', string_agg(line_no || ':' || line, chr(10) ORDER BY line_no)
  FROM (SELECT DISTINCT file_id, line_no, line FROM log_lines) GROUP BY file_id
  UNION ALL
  SELECT file_id, '.json', body FROM activity_docs WHERE body <> ''),
j AS (SELECT run_id, file_id, first_value(file_id) OVER same AS original_id, count(*) OVER (PARTITION BY ext, content) AS copies
      FROM f JOIN c USING (file_id, ext)
      WINDOW same AS (PARTITION BY ext, content ORDER BY uploaded_at, file_id))
SELECT run_id, file_id, original_id, copies, file_id <> original_id AS is_duplicate FROM j
