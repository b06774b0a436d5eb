-- key: id
-- The history without the runs named by delete edits.
SELECT id, "timestamp", mode, status FROM run_history
WHERE id NOT IN (SELECT target_id FROM history_edits WHERE op = 'delete')
