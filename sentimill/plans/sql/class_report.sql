-- Precision, recall, F1 and support per label of the saved model's predictions.
WITH stop AS (SELECT list(word) AS words FROM stop_words),
toks AS (
  SELECT r.*,
         list_filter(
           coalesce(regexp_extract_all(
             trim(regexp_replace(regexp_replace(regexp_replace(lower(r.reviewText),
               '[!-/:-@\[-`{-~]', '', 'g'), '\p{Nd}+', '', 'g'), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')),
             '[\p{L}\p{N}_]{2,}'), []),
           lambda t: NOT list_contains(stop.words, t)) AS tokens
  FROM product_reviews r CROSS JOIN stop
),
counts AS (
  SELECT review_id, term, count(*) AS n
  FROM (SELECT review_id, unnest(tokens) AS term FROM toks)
  GROUP BY review_id, term),
raw AS (SELECT c.review_id, c.n * m.idf AS w, m.w_negative, m.w_neutral, m.w_positive
        FROM counts c JOIN model_terms m USING (term)),
unit AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY review_id)) AS u FROM raw),
sums AS (SELECT review_id, sum(u * w_negative) AS sn, sum(u * w_neutral) AS su, sum(u * w_positive) AS sp
         FROM unit GROUP BY review_id),
scores AS (
  SELECT r.review_id, r.overall,
         (SELECT intercept FROM model_classes WHERE label = 'Negative') + coalesce(s.sn, 0) AS score_negative,
         (SELECT intercept FROM model_classes WHERE label = 'Neutral') + coalesce(s.su, 0) AS score_neutral,
         (SELECT intercept FROM model_classes WHERE label = 'Positive') + coalesce(s.sp, 0) AS score_positive
  FROM product_reviews r LEFT JOIN sums s USING (review_id)),
predicted AS (
  SELECT *,
         CASE WHEN score_negative >= score_neutral AND score_negative >= score_positive THEN 'Negative'
              WHEN score_neutral >= score_positive THEN 'Neutral' ELSE 'Positive' END AS prediction,
         CASE WHEN overall < 3 THEN 'Negative' WHEN overall = 3 THEN 'Neutral' ELSE 'Positive' END AS label
  FROM scores),
grid AS (SELECT a.l AS label, b.l AS predicted
         FROM (SELECT DISTINCT label AS l FROM predicted UNION SELECT DISTINCT prediction FROM predicted) a
         CROSS JOIN (SELECT DISTINCT label AS l FROM predicted UNION SELECT DISTINCT prediction FROM predicted) b),
cm AS (
  SELECT g.label, g.predicted, count(p.review_id)::BIGINT AS reviews
  FROM grid g LEFT JOIN predicted p ON p.label = g.label AND p.prediction = g.predicted
  GROUP BY g.label, g.predicted),
rep AS (
  SELECT label,
         coalesce(sum(reviews) FILTER (WHERE label = predicted), 0) AS tp,
         sum(reviews) AS support,
         (SELECT sum(reviews) FROM cm c2 WHERE c2.predicted = cm.label) AS pred_n
  FROM cm GROUP BY label),
pr AS (
  SELECT label, support, tp,
         CASE WHEN pred_n = 0 THEN 0.0 ELSE tp / pred_n::DOUBLE END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support::DOUBLE END AS recall
  FROM rep),
f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM pr)
SELECT label, precision, recall, f1, support::BIGINT AS support FROM f
