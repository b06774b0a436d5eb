-- key: pair_id
-- Directed, absolute and symmetric comparisons of paired durations, rounded half away from zero.
WITH t AS (SELECT pair_id, sequential_ms AS s, parallel_ms AS p,
                  greatest(sequential_ms, parallel_ms) AS hi, least(sequential_ms, parallel_ms) AS lo
           FROM timing_pairs),
r AS (SELECT *,
        CASE WHEN p = 0 THEN 0.0 ELSE sign(s) * ((2 * abs(s) * 100 + p) // (2 * p)) / 100.0 END AS speedup,
        CASE WHEN s = 0 THEN 0.0 ELSE sign(s - p) * ((2 * abs(s - p) * 100 * 10 + s) // (2 * s)) / 10.0 END AS percent_faster,
        CASE WHEN s = 0 THEN 0.0 ELSE ((2 * abs(s - p) * 100 * 10 + s) // (2 * s)) / 10.0 END AS abs_percent,
        CASE WHEN s = 0 OR p = 0 THEN 1.0 ELSE ((2 * hi * 100 + lo) // (2 * lo)) / 100.0 END AS sym_ratio,
        CASE WHEN hi = 0 THEN 0.0 ELSE ((2 * (hi - lo) * 100 * 100 + hi) // (2 * hi)) / 100.0 END AS sym_percent
      FROM t)
SELECT pair_id, speedup, percent_faster, s - p AS difference_ms,
       CASE WHEN s > p THEN 'parallel' WHEN s < p THEN 'sequential' ELSE 'tie' END AS winner,
       speedup >= 1.1 AS parallel_advantage, speedup >= 1.5 AS recommend_parallel,
       abs_percent, sym_ratio, sym_percent
FROM r
