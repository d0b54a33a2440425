-- Review text with white-space runs collapsed to one space, ends trimmed.
SELECT review_id, trim(regexp_replace(reviewText, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS text
FROM product_reviews
