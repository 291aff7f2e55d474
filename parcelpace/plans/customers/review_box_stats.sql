WITH scores AS (
    FROM {review_scores_by_status}
), boxes AS (
    SELECT delivery_status,
           quantile_cont(review_score::DOUBLE, 0.25) AS q1,
           quantile_cont(review_score::DOUBLE, 0.5) AS median,
           quantile_cont(review_score::DOUBLE, 0.75) AS q3
    FROM scores GROUP BY 1
)
SELECT delivery_status, count(*) AS n, q1, median, q3,
       min(review_score) FILTER (inside) AS whisker_lo,
       max(review_score) FILTER (inside) AS whisker_hi,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, review_score BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM scores JOIN boxes USING (delivery_status))
GROUP BY ALL
