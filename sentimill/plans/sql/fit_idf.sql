-- Smoothed idf of every vocabulary term over all review rows.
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
SELECT term, doc_freq, ln((1 + (SELECT count(*) FROM product_reviews)) / (1 + doc_freq)::DOUBLE) + 1 AS idf
FROM (SELECT term, count(*)::BIGINT AS doc_freq
      FROM (SELECT review_id, unnest(list_distinct(tokens)) AS term FROM toks)
      GROUP BY term)
