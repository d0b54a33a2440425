-- TF-IDF fitted on all reviews, applied to those reviews, long form.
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
idf AS (
  SELECT term, ln((1 + (SELECT count(*) FROM product_reviews)) / (1 + count(*))::DOUBLE) + 1 AS idf
  FROM (SELECT review_id, unnest(list_distinct(tokens)) AS term FROM toks)
  GROUP BY term),
raw AS (SELECT c.review_id, c.term, c.n * i.idf AS w FROM counts c JOIN idf i USING (term))
SELECT review_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY review_id)) AS weight FROM raw
