-- Review text without the 32 ASCII punctuation marks.
SELECT review_id, regexp_replace(reviewText, '[!-/:-@\[-`{-~]', '', 'g') AS text FROM product_reviews
