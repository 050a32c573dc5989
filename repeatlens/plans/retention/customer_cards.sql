-- The display strings of the report.
-- uses: at_risk_report, churn_reasons
SELECT customer_unique_id, printf('R$%.2f', clv) AS clv_text,
    printf('%.1f%%', repeat_probability_pct) AS probability_text,
    coalesce(avg_review_score::VARCHAR, 'nan') || '/5' AS review_text, churn_reason
FROM at_risk_report JOIN churn_reasons USING (customer_unique_id)
