-- key: file_id, line_no
-- Valid sale rows with gross, discount amount and net (compared with a relative tolerance).
WITH l AS (SELECT DISTINCT file_id, line_no, line FROM csv_lines WHERE line_no > 1),
s AS (SELECT file_id, line_no, string_split(line, ',') AS f FROM l),
p AS (
  SELECT file_id, line_no, f[2] AS product,
         TRY_CAST(NULLIF(regexp_extract(f[4], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE) AS price,
         TRY_CAST(NULLIF(regexp_extract(f[5], '^[+-]?[0-9]+', 0), '') AS BIGINT) AS quantity,
         TRY_CAST(NULLIF(regexp_extract(f[6], '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0), '') AS DOUBLE) AS discount
  FROM s WHERE len(f) = 6),
v AS (
  SELECT * FROM p
  WHERE price IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL
    AND NOT isinf(price) AND NOT isinf(discount)
    AND price > 0 AND quantity > 0 AND discount BETWEEN 0 AND 100)
SELECT file_id, line_no, product, price, quantity, discount,
       price * quantity AS gross,
       price * quantity * discount / 100 AS discount_amount,
       price * quantity * (100 - discount) / 100 AS net
FROM v
