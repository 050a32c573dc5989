-- Precision, recall and F1 per class, with accuracy and averages.
-- uses: confusion_matrix
WITH counts AS (
    SELECT actual_label, predicted_label, n_customers AS hits,
        (sum(n_customers) OVER (PARTITION BY actual_label))::BIGINT AS support,
        coalesce(n_customers / nullif(sum(n_customers) OVER (PARTITION BY predicted_label), 0), 0) AS p,
        coalesce(n_customers / nullif(sum(n_customers) OVER (PARTITION BY actual_label), 0), 0) AS r
    FROM confusion_matrix
), classes AS (
    SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        coalesce(support / nullif(sum(support) OVER (), 0), 0) AS weight
    FROM counts
    WHERE actual_label = predicted_label
)
SELECT actual_label::VARCHAR AS row_name, p AS precision, r AS recall, f AS f1_score, support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(sum(hits) / nullif(sum(support), 0), 0), sum(support)::BIGINT
FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support)::BIGINT FROM classes
