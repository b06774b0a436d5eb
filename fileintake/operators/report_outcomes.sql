-- key: id
-- Outcomes per stored report: status markers (header as fallback) and sections.
WITH i AS (SELECT id, result, list_filter(list_transform(string_split(files, ','), lambda x: regexp_replace(x, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS items
      FROM run_history WHERE mode <> 'benchmark'),
u AS (SELECT id, result, unnest(items) AS file_name, unnest(generate_series(1, len(items))) AS pos FROM i WHERE len(items) > 0),
p AS (SELECT id, pos, file_name, result, strpos(result, '[' || file_name || ']') AS hit FROM u),
r AS (SELECT id, pos, file_name, CASE WHEN hit > 0 THEN substring(result, hit) END AS rest FROM p),
c AS (SELECT id, pos, file_name,
             regexp_replace(CASE WHEN strpos(rest, chr(10) || '[') > 0 THEN substring(rest, 1, strpos(rest, chr(10) || '[') - 1)
                                 ELSE rest END, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS section
      FROM r),
sec AS (SELECT id, pos, file_name, section,
             CASE WHEN contains(section, '• Estado: parcial') THEN 'partial'
                  WHEN section IS NULL OR contains(section, '• Estado: error') THEN 'error' ELSE 'success' END AS status
        FROM c
        UNION ALL
        SELECT id, 1, NULL, NULL, 'success' FROM run_history WHERE mode = 'benchmark'),
mk AS (SELECT id, (length(result) - length(replace(result, '• Estado: éxito', ''))) // length('• Estado: éxito') AS s,
                 (length(result) - length(replace(result, '• Estado: error', ''))) // length('• Estado: error') + (length(result) - length(replace(result, '• Estado: parcial', ''))) // length('• Estado: parcial') AS e,
                 TRY_CAST(NULLIF(regexp_extract(result, '(?s)✅ Exitosos: ([0-9]+).*?❌ Errores:\s*([0-9]+)', 1), '') AS BIGINT) AS hs,
                 TRY_CAST(NULLIF(regexp_extract(result, '(?s)✅ Exitosos: ([0-9]+).*?❌ Errores:\s*([0-9]+)', 2), '') AS BIGINT) AS he
          FROM run_history),
o AS (SELECT id, CASE WHEN s = 0 AND e = 0 THEN coalesce(hs, 0) ELSE s END AS successes,
             CASE WHEN s = 0 AND e = 0 THEN coalesce(he, 0) ELSE e END AS errors FROM mk),
sc AS (SELECT id, count(*) AS sec_files, count(*) FILTER (WHERE status = 'success') AS sec_successes FROM sec GROUP BY id)
SELECT o.id, o.successes + o.errors AS total_files, o.successes, o.errors, coalesce(sc.sec_files, 0) AS sec_files,
       coalesce(sc.sec_successes, 0) AS sec_successes, coalesce(sc.sec_files, 0) - coalesce(sc.sec_successes, 0) AS sec_errors
FROM o LEFT JOIN sc USING (id)
