-- Each delivered file with its status and its counts of records and fields.
-- uses: delivered_records
WITH fields AS (
    SELECT file_id, unnest(expected) AS name, unnest(texts) AS text FROM delivered_records WHERE accepted
), field_counts AS (
    SELECT file_id, count(*) - count(text) AS n_empty, count(text) FILTER (NOT CASE
        WHEN name IN ('price', 'freight_value', 'payment_value')
            THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(text AS DECIMAL(18, 2)) IS NOT NULL
        WHEN name = 'review_score'
            THEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AND coalesce(isfinite(TRY_CAST(text AS DOUBLE)), false)
        WHEN regexp_matches(name, '(item_id|sequential|installments|_qty|_g|_cm)$')
            THEN regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
        ELSE true
    END) AS n_bad_numbers
    FROM fields
    GROUP BY file_id
)
SELECT file_id, table_name, if(file_loaded, 'loaded', 'rejected') AS status,
    count(*) FILTER (accepted) AS n_accepted,
    count(*) FILTER (record_no > 0 AND NOT accepted) AS n_rejected,
    coalesce(any_value(n_empty), 0) AS n_empty,
    coalesce(any_value(n_bad_numbers), 0) AS n_bad_numbers
FROM delivered_records LEFT JOIN field_counts USING (file_id)
GROUP BY file_id, table_name, file_loaded
