"""Complete jobs. Each takes ``(spark, folder, **parameters)``, reads the input
tables from ``folder`` and returns the result as a DataFrame."""
