-- Per true and predicted label, the twenty terms that push the wrong predictions most.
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
raw AS (SELECT c.review_id, c.term, c.n * m.idf AS w, m.w_negative, m.w_neutral, m.w_positive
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
pushes AS (
  SELECT p.label, p.prediction AS predicted, u.term, count(*) AS reviews,
         sum(u.u * (CASE p.prediction WHEN 'Negative' THEN w_negative WHEN 'Neutral' THEN w_neutral ELSE w_positive END
                    - CASE p.label WHEN 'Negative' THEN w_negative WHEN 'Neutral' THEN w_neutral ELSE w_positive END)) AS push
  FROM predicted p JOIN unit u USING (review_id)
  WHERE p.label <> p.prediction
  GROUP BY ALL),
ranked AS (
  SELECT label, predicted,
         (row_number() OVER (PARTITION BY label, predicted ORDER BY round(push, 9) DESC, term))::INTEGER AS rank, term, push, reviews
  FROM pushes WHERE push > 0)
SELECT * FROM ranked WHERE rank <= 20
