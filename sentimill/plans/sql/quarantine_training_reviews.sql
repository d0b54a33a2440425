-- Reviews without usable text: null, or empty / white space only.
SELECT review_id,
       CASE WHEN reviewText IS NULL THEN 'null_text' ELSE 'blank_text' END AS reason
FROM product_reviews
WHERE reviewText IS NULL
   OR trim(regexp_replace(reviewText, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) = ''
