-- key: file_id, line_no
-- Valid sales of supported CSV files whose price is over ten times, or under a tenth of, the product's median price.
WITH files AS (SELECT DISTINCT file_id FROM upload_files WHERE regexp_extract(file_name, '(\.[^.]*)$', 1) = '.csv' AND size_bytes IS NOT NULL),
l AS (SELECT DISTINCT file_id, line_no, line FROM csv_lines SEMI JOIN files USING (file_id) WHERE line_no > 1),
s AS (SELECT file_id, line_no, string_split(line, ',') AS f FROM l),
p AS (
  SELECT file_id, line_no, f[2] AS product,
         TRY_CAST(NULLIF(regexp_extract(f[4], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE) AS price,
         TRY_CAST(NULLIF(regexp_extract(f[5], '^[+-]?[0-9]+', 0), '') AS BIGINT) AS quantity,
         TRY_CAST(NULLIF(regexp_extract(f[6], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE) AS discount
  FROM s WHERE len(f) = 6),
v AS (SELECT file_id, line_no, product, price, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(28,8)) AS exact FROM p
      WHERE price > 0 AND NOT isinf(price) AND quantity > 0 AND discount BETWEEN 0 AND 100),
m AS (SELECT product, median(price) AS usual_price, count(*) AS sales, list_sort(list(exact)) AS ordered FROM v GROUP BY product),
u AS (SELECT product, usual_price, sales, ordered[(sales + 1) // 2] + ordered[sales // 2 + 1] AS twice FROM m)
SELECT file_id, line_no, product, price, usual_price, sales
FROM v JOIN u USING (product) WHERE 2 * exact > 10 * twice OR 20 * exact < twice
