-- The inputs by mean absolute contribution.
-- uses: shapley_values
SELECT feature, avg(abs(shap_value)) AS mean_abs_shap,
    (row_number() OVER (ORDER BY avg(abs(shap_value)) DESC, input_no))::INT AS importance_rank
FROM shapley_values JOIN explained_inputs USING (feature)
GROUP BY feature, input_no
