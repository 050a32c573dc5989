-- Contributions in ten equally wide bands of each input's value.
-- uses: shapley_values
WITH ranges AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM shapley_values GROUP BY feature)
SELECT feature,
    (CASE WHEN value IS NULL THEN 0 WHEN hi = lo THEN 1 ELSE least(10, 1 + floor(10 * (value - lo) / (hi - lo))) END)::INT
        AS band,
    count(*) AS n_customers, min(value) AS min_value, max(value) AS max_value,
    min(shap_value) AS min_shap, avg(shap_value) AS mean_shap, max(shap_value) AS max_shap
FROM shapley_values JOIN ranges USING (feature)
GROUP BY feature, band
