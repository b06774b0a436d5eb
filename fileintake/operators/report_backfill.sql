-- key: id, pos
-- Every section with its status and mined metrics.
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
mt AS (SELECT id, pos,
    CASE WHEN ext = '.csv' AND regexp_extract(section, 'Registros válidos:\s*([0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(section, 'Registros válidos:\s*([0-9]+)', 1) AS BIGINT) END AS valid_records,
    CASE WHEN ext = '.csv' AND regexp_extract(section, 'Productos únicos:\s*([0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(section, 'Productos únicos:\s*([0-9]+)', 1) AS BIGINT) END AS unique_products,
    CASE WHEN ext = '.csv' AND regexp_extract(section, 'Ventas totales: \$\s*([0-9.]+)', 1) <> '' THEN TRY_CAST(regexp_extract(section, 'Ventas totales: \$\s*([0-9.]+)', 1) AS DOUBLE) END AS total_sales,
    CASE WHEN ext = '.json' AND regexp_extract(section, 'Total usuarios:\s*([0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(section, 'Total usuarios:\s*([0-9]+)', 1) AS BIGINT) END AS total_users,
    CASE WHEN ext = '.json' AND regexp_extract(section, 'Usuarios activos:\s*([0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(section, 'Usuarios activos:\s*([0-9]+)', 1) AS BIGINT) END AS active_users,
    CASE WHEN ext = '.json' AND regexp_extract(section, 'Total sesiones:\s*([0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(section, 'Total sesiones:\s*([0-9]+)', 1) AS BIGINT) END AS total_sessions,
    CASE WHEN ext = '.log' AND regexp_extract(section, 'Total l[ií]neas:\s*([0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(section, 'Total l[ií]neas:\s*([0-9]+)', 1) AS BIGINT) END AS total_lines,
    CASE WHEN ext = '.log' AND regexp_extract(section, 'DEBUG:\s*([0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(section, 'DEBUG:\s*([0-9]+)', 1) AS BIGINT) END AS n_debug,
    CASE WHEN ext = '.log' AND regexp_extract(section, 'INFO:\s*([0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(section, 'INFO:\s*([0-9]+)', 1) AS BIGINT) END AS n_info,
    CASE WHEN ext = '.log' AND regexp_extract(section, 'WARN:\s*([0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(section, 'WARN:\s*([0-9]+)', 1) AS BIGINT) END AS n_warn,
    CASE WHEN ext = '.log' AND regexp_extract(section, 'ERROR:\s*([0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(section, 'ERROR:\s*([0-9]+)', 1) AS BIGINT) END AS n_error,
    CASE WHEN ext = '.log' AND regexp_extract(section, 'FATAL:\s*([0-9]+)', 1) <> '' THEN TRY_CAST(regexp_extract(section, 'FATAL:\s*([0-9]+)', 1) AS BIGINT) END AS n_fatal
  FROM (SELECT *, regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '(\.[^.]*)$', 1) AS ext FROM sec
        WHERE section IS NOT NULL))
SELECT sec.id, sec.pos, sec.file_name, sec.status, mt.valid_records, mt.unique_products, mt.total_sales,
       mt.total_users, mt.active_users, mt.total_sessions, mt.total_lines
FROM sec LEFT JOIN mt USING (id, pos)
