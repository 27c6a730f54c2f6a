"""Models trained on warehouse data. Spark aggregates the sales; only coefficients are collected."""
