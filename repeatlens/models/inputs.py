"""Feature and target columns for the repeat purchase and customer value models.

Features are listed explicitly rather than derived by exclusion, so a new column is never added to a model by accident.
"""

REPEAT_LABEL = "repeat_purchase"
VALUE_TARGET = "clv_target"

# Frequency and spend define the targets. Recency differs from tenure only for repeat buyers, so it leaks the label.
REPEAT_INPUTS = (
    "avg_order_value",
    "avg_review_score",
    "tenure_days",
    "avg_items_per_order",
    "avg_freight",
)
# Average order value equals the target for one-time buyers, so the value model excludes it to avoid target leakage.
VALUE_INPUTS = ("avg_review_score", "tenure_days", "avg_items_per_order", "avg_freight")
HISTORY_INPUTS = ("recency_days", "frequency", "monetary")

REPEAT_MODEL = "repeat"
VALUE_MODEL = "clv"
MODEL_INPUTS = {REPEAT_MODEL: REPEAT_INPUTS, VALUE_MODEL: VALUE_INPUTS}
