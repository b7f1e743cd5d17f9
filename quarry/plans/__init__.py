"""Ready-made jobs: each takes ``(spark, data_dir)``, reads the raw tables it needs from
``data_dir`` and returns the result as a DataFrame."""
