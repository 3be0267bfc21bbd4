"""Published queries and whole jobs. Every function takes ``(spark, tables_dir)``,
reads the input tables it needs from ``tables_dir`` and returns a DataFrame."""
