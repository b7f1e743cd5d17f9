"""quarry: DataFrame operators for marketplace, product and experiment analytics on Spark.

The package is organised by concern:

* ``quarry.sources``   - declared table schemas, readers and writers (parquet, CSV, partitioned marts).
* ``quarry.functions`` - column-level helpers: rounding, banding, ratios, tail probabilities, hashing.
* ``quarry.operators`` - ``DataFrame -> DataFrame`` building blocks: quality checks, exact quantiles,
  distributions, listing-market reports, funnels, revenue, experiment tests, bootstrap, ride feeds.
* ``quarry.plans``     - ready-made jobs of the form ``job(spark, data_dir) -> DataFrame`` that read the
  raw tables from ``data_dir`` and chain the operators.
* ``quarry.streaming`` - Structured Streaming jobs that keep daily tables current.

Every operator is lazy: it returns a DataFrame plan and never collects data to the driver.
"""

__version__ = "0.1.0"
