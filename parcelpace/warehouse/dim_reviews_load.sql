WITH converted AS (
    SELECT review_id, order_id,
           try_cast(regexp_extract(review_score,
               '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]+)?[\t-\r ]*$', 1) AS INTEGER)
               AS review_score,
           CASE WHEN NOT regexp_matches(review_creation_date, '^[\t-\r ]*0000')
               THEN try_cast(regexp_extract(review_creation_date,
                   '^[\t-\r ]*([0-9]{4}-[0-9]{2}-[0-9]{2}'
                   || '([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?)[\t-\r ]*$', 1) AS TIMESTAMP)
               END AS review_creation_date,
           CASE WHEN NOT regexp_matches(review_answer_timestamp, '^[\t-\r ]*0000')
               THEN try_cast(regexp_extract(review_answer_timestamp,
                   '^[\t-\r ]*([0-9]{4}-[0-9]{2}-[0-9]{2}'
                   || '([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?)[\t-\r ]*$', 1) AS TIMESTAMP)
               END AS review_answer_timestamp
    FROM raw_order_reviews
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL
)
SELECT * FROM converted
QUALIFY row_number() OVER (PARTITION BY order_id, review_id
    ORDER BY review_score DESC NULLS LAST, review_creation_date DESC NULLS LAST,
             review_answer_timestamp DESC NULLS LAST) = 1
