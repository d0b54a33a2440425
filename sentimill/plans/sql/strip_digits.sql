-- Review text without decimal digits of any script.
SELECT review_id, regexp_replace(reviewText, '\p{Nd}+', '', 'g') AS text FROM product_reviews
