"""Statistical models fitted with Spark aggregations."""
