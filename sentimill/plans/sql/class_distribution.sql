-- Reviews per label and their share of all rows, every label listed.
WITH lab AS (
  SELECT CASE WHEN overall < 3 THEN 'Negative' WHEN overall = 3 THEN 'Neutral' ELSE 'Positive' END AS sentiment
  FROM product_reviews),
grid AS (SELECT unnest(['Negative', 'Neutral', 'Positive']) AS sentiment),
c AS (SELECT sentiment, count(*) AS reviews FROM lab GROUP BY sentiment)
SELECT g.sentiment, coalesce(c.reviews, 0)::BIGINT AS reviews,
       coalesce(c.reviews, 0) / (SELECT count(*) FROM product_reviews)::DOUBLE AS share
FROM grid g LEFT JOIN c USING (sentiment)
