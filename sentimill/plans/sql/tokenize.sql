-- Word tokens of the cleaned text, in order, repeats kept.
SELECT review_id, coalesce(regexp_extract_all(trim(regexp_replace(regexp_replace(regexp_replace(lower(reviewText), '[!-/:-@\[-`{-~]', '', 'g'), '\p{Nd}+', '', 'g'), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')), '[\p{L}\p{N}_]{2,}'), []) AS tokens
FROM product_reviews
