SELECT days_late, count(*) AS n_reviews, sum(review_score) / count(*) AS avg_review_score
FROM {order_outcomes} JOIN {dim_reviews_load} USING (order_id)
WHERE review_score IS NOT NULL
GROUP BY 1
