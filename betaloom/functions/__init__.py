"""Column expressions and small numeric helpers. None of these trigger a Spark job."""
