-- Keyed result table maintained from the stream of result documents: the latest
-- document per review (ties: largest _id) and the number of documents stored for it.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY asin, reviewText ORDER BY processingTime DESC, _id DESC) AS rn,
         count(DISTINCT _id) OVER (PARTITION BY asin, reviewText) AS versions
  FROM result_docs)
SELECT asin, reviewText AS review_text, prediction, processingTime AS processing_time, versions::BIGINT AS versions
FROM ranked WHERE rn = 1
