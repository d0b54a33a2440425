-- Rating-derived label: below 3 Negative, exactly 3 Neutral, anything else (3.5, NaN, null) Positive.
SELECT review_id, overall,
       CASE WHEN overall < 3 THEN 'Negative' WHEN overall = 3 THEN 'Neutral' ELSE 'Positive' END AS sentiment
FROM product_reviews
