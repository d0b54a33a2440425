-- The keyed result table, exported as CSV and read back unchanged.
-- with a name-based UUID of the pair.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asin, reviewText ORDER BY processingTime, _id) AS rn
  FROM result_docs),
hashed AS (
  SELECT *, md5(length(asin)::VARCHAR || ':' || asin || reviewText) AS h FROM ranked WHERE rn = 1)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-'
       || substr('89ab', ((position(substr(h, 17, 1) IN '0123456789abcdef') - 1) % 4) + 1, 1)
       || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS id,
       asin, reviewText AS review_text, prediction, processingTime AS processing_time
FROM hashed
