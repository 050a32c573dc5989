-- Each customer's inputs from the strongest contribution down, with their text.
-- uses: shapley_values
SELECT customer_unique_id, feature, value, shap_value,
    (row_number() OVER (PARTITION BY customer_unique_id ORDER BY abs(shap_value) DESC, input_no))::INT AS factor_rank,
    printf('%s=%s (%s%.3f)', feature, coalesce(printf('%.1f', value), 'nan'), if(shap_value > 0, '+', ''), shap_value)
        AS text
FROM shapley_values JOIN explained_inputs USING (feature)
