-- The stored regressor's errors in money.
-- uses: predict_clv
SELECT count(*) AS n_customers, avg(abs(predicted_clv - clv_target)) AS mae,
    sqrt(avg((predicted_clv - clv_target) ** 2)) AS rmse,
    1 - avg((predicted_clv - clv_target) ** 2) / nullif(var_pop(clv_target), 0) AS r2,
    avg(clv_target) AS mean_actual
FROM predict_clv
