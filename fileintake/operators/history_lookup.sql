-- key: id
-- Requested ids (edit targets) with the stored run when it exists.
WITH w AS (SELECT DISTINCT target_id AS id FROM history_edits)
SELECT w.id, h.id IS NOT NULL AS found, h."timestamp", h.files, h.mode, h.status
FROM w LEFT JOIN run_history h USING (id)
