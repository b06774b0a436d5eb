-- key: position
-- Page 1 of 10 runs of the newest-first list, with the total and page count on every row.
WITH r AS (SELECT id, "timestamp", mode, row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS position FROM run_history),
t AS (SELECT count(*) AS total, greatest(1, CAST(ceil(count(*) / 10.0) AS BIGINT)) AS total_pages FROM run_history)
SELECT r.position, r.id, r."timestamp", r.mode, t.total, t.total_pages
FROM t LEFT JOIN r ON r.position BETWEEN 1 AND 10
