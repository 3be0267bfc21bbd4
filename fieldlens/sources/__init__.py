"""Input readers: Parquet tables, delimited files, JSON landings and file listings."""
