-- Lower-cased review text.
SELECT review_id, lower(reviewText) AS text FROM product_reviews
