-- key: id
-- Runs in the Monday-to-Sunday UTC week holding the newest stored run.
WITH a AS (SELECT date_trunc('week', timezone('UTC', max("timestamp"))) AS lo FROM run_history)
SELECT id, "timestamp", mode, status FROM run_history, a
WHERE timezone('UTC', "timestamp") >= a.lo AND timezone('UTC', "timestamp") < a.lo + INTERVAL 7 DAY
