-- The segment by strongest factor and angle.
-- uses: at_risk_customers, retention_angles
SELECT top_feature, angle, count(*) AS n_customers, sum(clv_target) AS total_spend,
    sum(clv_target) / nullif(sum(sum(clv_target)) OVER (), 0) AS spend_share, avg(repeat_purchase_proba) AS mean_proba
FROM at_risk_customers JOIN retention_angles USING (customer_unique_id)
GROUP BY top_feature, angle
