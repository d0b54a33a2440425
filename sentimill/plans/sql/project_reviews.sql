-- Training columns of every review, unchanged.
SELECT review_id, asin, reviewText, overall FROM product_reviews
