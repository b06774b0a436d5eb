-- key:
-- One row: total runs, runs per known mode, and the mean duration rounded per mode and again overall.
WITH m AS (SELECT mode, count(*) AS n, sum(total_time) AS s, count(total_time) AS k FROM run_history GROUP BY mode),
r AS (SELECT *, CASE WHEN k > 0 THEN sign(s) * ((2 * abs(s) + k) // (2 * k)) ELSE 0 END AS mean FROM m),
a AS (SELECT sum(n) AS total, sum(n) FILTER (WHERE mode = 'sequential') AS sequential,
             sum(n) FILTER (WHERE mode = 'parallel') AS parallel, sum(n) FILTER (WHERE mode = 'benchmark') AS benchmark,
             sum(mean * n) AS w FROM r)
SELECT coalesce(total, 0) AS total, coalesce(sequential, 0) AS sequential, coalesce(parallel, 0) AS parallel,
       coalesce(benchmark, 0) AS benchmark,
       CASE WHEN coalesce(total, 0) > 0 THEN sign(w) * ((2 * abs(w) + total) // (2 * total)) ELSE 0 END AS mean_time
FROM a
