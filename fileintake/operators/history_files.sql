-- key: id, pos
-- The stored file list of each run, one row per non-empty trimmed item.
WITH i AS (SELECT id, list_filter(list_transform(string_split(files, ','), lambda x: regexp_replace(x, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), lambda x: x <> '') AS items
           FROM run_history),
u AS (SELECT id, len(items) AS file_count, unnest(items) AS full_name, unnest(generate_series(1, len(items))) AS pos
      FROM i WHERE len(items) > 0),
n AS (SELECT *, regexp_extract(full_name, '([^/]*)$', 1) AS name FROM u)
SELECT id, pos, full_name, name, regexp_extract(name, '\.([^.]*)$', 1) AS extension, file_count FROM n
