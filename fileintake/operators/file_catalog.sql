-- key: file_id
-- The file catalog: one row per distinct file id, typed by case-sensitive extension.
WITH f AS (SELECT DISTINCT file_id, run_id, file_path, file_name, size_bytes FROM upload_files),
e AS (SELECT *, regexp_extract(file_name, '(\.[^.]*)$', 1) AS extension FROM f)
SELECT file_id, run_id, file_path, file_name, extension,
       CASE extension WHEN '.csv' THEN 'csv' WHEN '.json' THEN 'json' WHEN '.log' THEN 'log' ELSE 'unsupported' END AS file_type,
       size_bytes,
       CASE WHEN size_bytes IS NULL THEN 'missing'
            WHEN extension NOT IN ('.csv', '.json', '.log') THEN 'unsupported' END AS problem
FROM e
