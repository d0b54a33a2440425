-- Feature tokens: tokens without stop words, order and repeats kept.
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
)
SELECT review_id, tokens FROM toks
