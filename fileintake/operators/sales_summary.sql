-- key: file_id
-- Per supported CSV file: valid records, distinct products, net total rounded once to cents.
WITH f AS (SELECT DISTINCT file_id, file_name, size_bytes FROM upload_files),
files AS (SELECT file_id FROM f WHERE regexp_extract(file_name, '(\.[^.]*)$', 1) = '.csv' AND size_bytes IS NOT NULL),
l AS (SELECT DISTINCT file_id, line_no, line FROM csv_lines WHERE line_no > 1),
s AS (SELECT file_id, line_no, string_split(line, ',') AS f FROM l),
p AS (
  SELECT file_id, f[2] AS product,
         NULLIF(regexp_extract(f[4], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0), '') AS price_text,
         TRY_CAST(NULLIF(regexp_extract(f[5], '^[+-]?[0-9]+', 0), '') AS BIGINT) AS quantity,
         NULLIF(regexp_extract(f[6], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0), '') AS discount_text
  FROM s WHERE len(f) = 6),
v AS (
  SELECT file_id, product, quantity,
         TRY_CAST(price_text AS DECIMAL(38,4)) AS price, TRY_CAST(discount_text AS DECIMAL(9,4)) AS discount
  FROM p
  WHERE TRY_CAST(price_text AS DOUBLE) > 0 AND NOT isinf(TRY_CAST(price_text AS DOUBLE))
    AND quantity > 0 AND TRY_CAST(discount_text AS DOUBLE) BETWEEN 0 AND 100),
m AS (
  SELECT file_id, count(*) AS valid_records, count(DISTINCT product) AS unique_products,
         sum(price * CAST(quantity AS DECIMAL(19,0)) * (100 - discount)) AS net100
  FROM v GROUP BY file_id)
SELECT file_id, coalesce(valid_records, 0) AS valid_records, coalesce(unique_products, 0) AS unique_products,
       CAST(coalesce(CAST(round(net100, 0) AS DECIMAL(38,0)), 0) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS total_sales
FROM files LEFT JOIN m USING (file_id)
