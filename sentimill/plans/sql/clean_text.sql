-- Cleaned review text: lower case, no ASCII punctuation, no digits, single spaces.
SELECT review_id, trim(regexp_replace(regexp_replace(regexp_replace(lower(reviewText), '[!-/:-@\[-`{-~]', '', 'g'), '\p{Nd}+', '', 'g'), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS cleaned FROM product_reviews
