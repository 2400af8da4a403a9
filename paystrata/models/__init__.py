"""Models trained on the silver layer. Spark aggregates the data to counts or per-customer features before fitting."""
