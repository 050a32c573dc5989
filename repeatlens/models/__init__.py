"""Training, scoring, explainability and maintenance for gradient-boosted tree models."""
