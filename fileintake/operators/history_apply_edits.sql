-- key: id
-- The history after all edits: deleted runs removed, valid updates applied in order.
WITH v AS (SELECT * FROM history_edits WHERE op = 'update' AND NOT coalesce(
    (list_contains(set_columns, 'files') AND (files IS NULL OR regexp_replace(files, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''))
 OR (list_contains(set_columns, 'mode') AND (mode IS NULL OR regexp_replace(mode, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = ''))
 OR (list_contains(set_columns, 'total_time') AND total_time IS NULL)
 OR (list_contains(set_columns, 'status') AND (status IS NULL OR status NOT IN ('success', 'partial', 'error'))), false)),
c_files AS (SELECT target_id AS id, files AS v FROM v WHERE list_contains(set_columns, 'files')
  QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY edited_at DESC, edit_id DESC) = 1),
c_mode AS (SELECT target_id AS id, mode AS v FROM v WHERE list_contains(set_columns, 'mode')
  QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY edited_at DESC, edit_id DESC) = 1),
c_total_time AS (SELECT target_id AS id, total_time AS v FROM v WHERE list_contains(set_columns, 'total_time')
  QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY edited_at DESC, edit_id DESC) = 1),
c_status AS (SELECT target_id AS id, status AS v FROM v WHERE list_contains(set_columns, 'status')
  QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY edited_at DESC, edit_id DESC) = 1),
c_report_path AS (SELECT target_id AS id, report_path AS v FROM v WHERE list_contains(set_columns, 'report_path')
  QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY edited_at DESC, edit_id DESC) = 1),
last AS (SELECT target_id AS id, max(edited_at) AS last_at FROM v GROUP BY target_id)
SELECT h."id", CASE WHEN c_files.id IS NOT NULL THEN c_files.v ELSE h.files END AS files, CASE WHEN c_mode.id IS NOT NULL THEN c_mode.v ELSE h.mode END AS mode, CASE WHEN c_total_time.id IS NOT NULL THEN c_total_time.v ELSE h.total_time END AS total_time, CASE WHEN c_status.id IS NOT NULL THEN c_status.v ELSE h.status END AS status, CASE WHEN c_report_path.id IS NOT NULL THEN c_report_path.v ELSE h.report_path END AS report_path, coalesce(last.last_at, h.updated_at) AS updated_at
FROM (SELECT * FROM run_history WHERE id NOT IN (SELECT target_id FROM history_edits WHERE op = 'delete')) h LEFT JOIN c_files USING (id) LEFT JOIN c_mode USING (id) LEFT JOIN c_total_time USING (id) LEFT JOIN c_status USING (id) LEFT JOIN c_report_path USING (id) LEFT JOIN last USING (id)
