-- Every review, with the median score in place of a missing one.
WITH marked AS (SELECT *, coalesce(isnan(review_score), true) AS was_missing FROM raw_reviews)
SELECT review_id, order_id,
    if(was_missing, (SELECT median(review_score) FROM marked WHERE NOT was_missing), review_score) AS review_score,
    was_missing
FROM marked
