-- The classifier's inputs, in the order that breaks ties.
SELECT * FROM (
    VALUES (0, 'avg_order_value'), (1, 'avg_review_score'), (2, 'tenure_days'), (3, 'avg_items_per_order'),
        (4, 'avg_freight')
) AS inputs (input_no, feature)
