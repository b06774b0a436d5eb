-- key: run_id
-- Per run: summed and joint working time of its files, most files at once, and the slowest file.
WITH e AS (SELECT DISTINCT event_id, run_id, file_id, state, epoch_us(event_time) AS us FROM file_progress),
f AS (SELECT run_id, file_id, min(us) FILTER (state = 'processing') AS s, max(us) FILTER (state = 'done') AS t FROM e GROUP BY run_id, file_id),
timed AS (SELECT * FROM f WHERE s <= t),
merged AS (SELECT *, max(t) OVER (PARTITION BY run_id ORDER BY s, t, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM timed),
busy AS (SELECT run_id, sum(greatest(t - greatest(s, coalesce(reached, s)), 0)) AS busy_us FROM merged GROUP BY run_id),
together AS (SELECT a.run_id, a.file_id, count(*) AS n FROM timed a JOIN timed b ON a.run_id = b.run_id AND b.s <= a.s AND a.s < b.t GROUP BY a.run_id, a.file_id),
peak AS (SELECT run_id, max(n) AS peak_files FROM together GROUP BY run_id),
slowest AS (SELECT run_id, file_id AS slowest_file_id FROM timed QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY t - s DESC, file_id) = 1),
r AS (SELECT run_id, count(*) AS files, count(*) FILTER (s <= t) AS timed_files, coalesce(sum(t - s) FILTER (s <= t), 0) AS work_us FROM f GROUP BY run_id)
SELECT run_id, files, timed_files, CAST(work_us AS BIGINT) AS work_us, CAST(coalesce(busy_us, 0) AS BIGINT) AS busy_us,
       CASE WHEN coalesce(busy_us, 0) = 0 THEN 0 ELSE CAST((200 * work_us + busy_us) // (2 * busy_us) AS DOUBLE) / 100 END AS speedup,
       coalesce(peak_files, 0) AS peak_files, slowest_file_id
FROM r LEFT JOIN busy USING (run_id) LEFT JOIN peak USING (run_id) LEFT JOIN slowest USING (run_id)
