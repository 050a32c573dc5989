-- Customers by actual and predicted class.
-- uses: repeat_scores
SELECT actual_label, predicted_label, count(customer_unique_id) AS n_customers
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual_label, predicted_label)
LEFT JOIN repeat_scores ON repeat_purchase = actual_label AND (repeat_purchase_proba > 0.5)::INT = predicted_label
GROUP BY ALL
