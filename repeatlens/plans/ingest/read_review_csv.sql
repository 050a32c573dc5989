-- The accepted records of the review files.
-- uses: delivered_records
SELECT file_id, texts[1] AS review_id, texts[2] AS order_id,
    if(regexp_full_match(texts[3], '-?[0-9]+(\.[0-9]+)?'), TRY_CAST(texts[3] AS DOUBLE), NULL) AS review_score,
    texts[4] AS review_comment_title, texts[5] AS review_comment_message,
    texts[6] AS review_creation_date, texts[7] AS review_answer_timestamp
FROM delivered_records
WHERE accepted AND table_name = 'raw_reviews'
