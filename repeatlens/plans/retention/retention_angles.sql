-- Each customer's strongest factor and the angle that follows from it.
-- uses: ranked_factors
SELECT customer_unique_id, text AS top_reason, feature AS top_feature, CASE
    WHEN feature = 'avg_review_score' AND shap_value < 0 THEN 'apology'
    WHEN feature = 'avg_freight' AND shap_value < 0 THEN 'shipping_offer'
    WHEN feature IN ('tenure_days', 'avg_order_value') THEN 'loyalty'
    ELSE 'general'
END AS angle
FROM ranked_factors
WHERE factor_rank = 1
