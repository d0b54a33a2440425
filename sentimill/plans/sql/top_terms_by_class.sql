-- Per label, the twenty terms found in the most reviews of that label.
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
per_term AS (
  SELECT sentiment, term, count(*)::BIGINT AS reviews
  FROM (SELECT CASE WHEN overall < 3 THEN 'Negative' WHEN overall = 3 THEN 'Neutral' ELSE 'Positive' END AS sentiment,
               unnest(list_distinct(tokens)) AS term
        FROM toks)
  GROUP BY sentiment, term),
ranked AS (
  SELECT sentiment, (row_number() OVER (PARTITION BY sentiment ORDER BY reviews DESC, term))::INTEGER AS rank,
         term, reviews
  FROM per_term)
SELECT * FROM ranked WHERE rank <= 20
