"""Models trained on the ingested table. Each is fitted on counts aggregated in Spark."""
