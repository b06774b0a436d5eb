-- key: file_id
-- Upload limits per file and per run: extension, presence, size and files per run.
WITH f AS (SELECT DISTINCT file_id, run_id, file_name, size_bytes FROM upload_files),
r AS (SELECT run_id, count(*) AS n FROM f GROUP BY run_id),
c AS (
  SELECT f.file_id, f.run_id,
         list_filter([
           CASE WHEN regexp_extract(file_name, '(\.[^.]*)$', 1) NOT IN ('.csv', '.json', '.log') THEN 'extension' END,
           CASE WHEN size_bytes IS NULL THEN 'missing' END,
           CASE WHEN size_bytes > 10000000 THEN 'size' END,
           CASE WHEN r.n > 10 THEN 'too_many_files' END], lambda x: x IS NOT NULL) AS reasons
  FROM f JOIN r USING (run_id))
SELECT file_id, run_id, reasons, len(reasons) = 0 AS file_ok,
       bool_and(len(reasons) = 0) OVER (PARTITION BY run_id) AS run_ok
FROM c
