-- key: file_id, line_no
-- Audit of every non-blank sales data line: field count, then six field rules in reverse field order.
WITH l AS (SELECT DISTINCT file_id, line_no, line FROM csv_lines WHERE line_no > 1),
nb AS (SELECT * FROM l WHERE regexp_replace(line, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''),
s AS (SELECT file_id, line_no, string_split(line, ',') AS f FROM nb),
t AS (SELECT file_id, line_no, len(f) AS n,
             list_transform(f, lambda x: regexp_replace(x, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS tf FROM s),
p AS (SELECT *,
        CASE WHEN NOT isinf(TRY_CAST(NULLIF(regexp_extract(tf[6], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE))
             THEN TRY_CAST(NULLIF(regexp_extract(tf[6], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE) END AS dv,
        TRY_CAST(NULLIF(regexp_extract(tf[5], '^[+-]?[0-9]+', 0), '') AS BIGINT) AS qv,
        CASE WHEN NOT isinf(TRY_CAST(NULLIF(regexp_extract(tf[4], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE))
             THEN TRY_CAST(NULLIF(regexp_extract(tf[4], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE) END AS pv
      FROM t),
v AS (SELECT file_id, line_no,
        CASE WHEN n <> 6 THEN ['Incomplete line (' || n || ' fields instead of 6)']
        ELSE list_filter([
          CASE WHEN tf[6] = '' THEN 'Empty discount'
               WHEN dv IS NULL THEN 'Invalid discount: ''' || tf[6] || ''''
               WHEN dv < 0 THEN 'Negative discount: ' || CAST(dv AS VARCHAR) || '%'
               WHEN dv > 100 THEN 'Discount too high: ' || CAST(dv AS VARCHAR) || '% (max 100%)' END,
          CASE WHEN tf[5] = '' THEN 'Empty quantity'
               WHEN qv IS NULL THEN 'Invalid quantity: ''' || tf[5] || ''''
               WHEN qv <= 0 THEN 'Quantity must be positive (found: ' || CAST(qv AS VARCHAR) || ')' END,
          CASE WHEN tf[4] = '' THEN 'Empty price'
               WHEN pv IS NULL THEN 'Invalid price: ''' || tf[4] || ''''
               WHEN pv <= 0 THEN 'Price must be positive (found: ' || CAST(pv AS VARCHAR) || ')' END,
          CASE WHEN tf[3] = '' THEN 'Empty category' END,
          CASE WHEN tf[2] = '' THEN 'Empty product name' END,
          CASE WHEN tf[1] = '' THEN 'Empty date' WHEN length(tf[1]) < 8 THEN 'Invalid date format (too short)' END
        ], lambda x: x IS NOT NULL) END AS violations
      FROM p)
SELECT file_id, line_no, violations, len(violations) = 0 AS is_valid FROM v
