"""Column expressions and array helpers. None of them trigger a Spark job."""
