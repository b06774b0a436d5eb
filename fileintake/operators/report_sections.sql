-- key: id, pos
-- Each listed file's block cut from its run's stored report, graded by its status line.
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
        SELECT id, 1, NULL, NULL, 'success' FROM run_history WHERE mode = 'benchmark')
SELECT * FROM sec
