-- key: id
-- Speed-up, percent faster and winner for durations recovered from stored reports.
WITH tm AS (SELECT id,
              coalesce(TRY_CAST(regexp_extract(result, '(?i)Sequential Mode:\s*([0-9]+(?:\.[0-9]+)?|\.)', 1) AS DOUBLE),
                       TRY_CAST(regexp_extract(result, '(?i)Secuencial:\s*([0-9]+(?:\.[0-9]+)?|\.)', 1) AS DOUBLE)) AS sequential_ms,
              coalesce(TRY_CAST(regexp_extract(result, '(?i)Parallel Mode:\s*([0-9]+(?:\.[0-9]+)?|\.)', 1) AS DOUBLE),
                       TRY_CAST(regexp_extract(result, '(?i)Paralelo:\s*([0-9]+(?:\.[0-9]+)?|\.)', 1) AS DOUBLE)) AS parallel_ms
       FROM run_history)
SELECT id, CASE WHEN parallel_ms = 0 THEN 0.0 ELSE round(sequential_ms / parallel_ms, 2) END AS speedup,
       CASE WHEN sequential_ms = 0 THEN 0.0 ELSE round((1 - parallel_ms / sequential_ms) * 100, 1) END AS percent_faster,
       CASE WHEN sequential_ms > parallel_ms THEN 'parallel' WHEN sequential_ms < parallel_ms THEN 'sequential' ELSE 'tie' END AS winner
FROM tm WHERE sequential_ms IS NOT NULL AND parallel_ms IS NOT NULL
