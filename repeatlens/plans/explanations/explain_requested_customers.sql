-- The ranked factors of the customers who were asked about.
-- uses: ranked_factors, repeat_scores
SELECT customer_unique_id, feature, factor_rank, value, shap_value, repeat_purchase_proba
FROM ranked_factors JOIN repeat_scores USING (customer_unique_id)
WHERE customer_unique_id IN (SELECT customer_unique_id FROM lookup_requests)
