-- key: file_id, line_no
-- Typed sale rows by the lenient rules: drop line 1, six fields, numeric prefixes.
WITH l AS (SELECT DISTINCT file_id, line_no, line FROM csv_lines WHERE line_no > 1),
s AS (SELECT file_id, line_no, string_split(line, ',') AS f FROM l),
p AS (
  SELECT file_id, line_no, f[1] AS sale_date, f[2] AS product, f[3] AS category,
         TRY_CAST(NULLIF(regexp_extract(f[4], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE) AS price,
         TRY_CAST(NULLIF(regexp_extract(f[5], '^[+-]?[0-9]+', 0), '') AS BIGINT) AS quantity,
         TRY_CAST(NULLIF(regexp_extract(f[6], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE) AS discount
  FROM s WHERE len(f) = 6)
SELECT * FROM p
WHERE price IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL
  AND NOT isinf(price) AND NOT isinf(discount)
