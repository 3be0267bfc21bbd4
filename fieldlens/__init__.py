"""fieldlens: Spark-native analytics over forum, review, panel, ride and lab-sample tables.

The package is organised the way a Spark job is read:

* ``sources``   - reading input tables, delimited and JSON landings, file listings.
* ``functions`` - Column expressions (code decoding, text normalisation, binning).
* ``operators`` - DataFrame-in, DataFrame-out building blocks (KPIs, sentiment,
  regressions, discontinuity estimates, tree models, ROC metrics, table maintenance).
* ``plans``     - whole jobs and published queries, each taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming ingestion of landed comment files.
"""

__version__ = "0.1.0"
