-- key: id
-- Sequential and parallel durations printed in stored reports (English labels first).
WITH tm AS (SELECT id,
              coalesce(TRY_CAST(regexp_extract(result, '(?i)Sequential Mode:\s*([0-9]+(?:\.[0-9]+)?|\.)', 1) AS DOUBLE),
                       TRY_CAST(regexp_extract(result, '(?i)Secuencial:\s*([0-9]+(?:\.[0-9]+)?|\.)', 1) AS DOUBLE)) AS sequential_ms,
              coalesce(TRY_CAST(regexp_extract(result, '(?i)Parallel Mode:\s*([0-9]+(?:\.[0-9]+)?|\.)', 1) AS DOUBLE),
                       TRY_CAST(regexp_extract(result, '(?i)Paralelo:\s*([0-9]+(?:\.[0-9]+)?|\.)', 1) AS DOUBLE)) AS parallel_ms
       FROM run_history)
SELECT * FROM tm WHERE sequential_ms IS NOT NULL AND parallel_ms IS NOT NULL
