-- Both cut-offs and the number of customers who meet them.
-- uses: at_risk_customers
SELECT count(*) AS n_customers, quantile_cont(clv_target, 0.75) AS clv_threshold,
    quantile_cont(repeat_purchase_proba, 0.3) AS proba_threshold, (SELECT count(*) FROM at_risk_customers) AS n_at_risk
FROM repeat_scores
