"""Intake of the analysis inputs: header files to typed tables, with a report of what arrived."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators.warehouse import column_audit
from fieldlens.sources.delimited import read_csv_inferred

KINDS = {"bigint": "integer", "decimal(38,0)": "integer", "double": "number", "string": "text"}


def intake_files(spark: SparkSession, landing: str, names: Sequence[str], out_dir: str) -> DataFrame:
    """Write each ``<landing>/<name>`` as a typed Parquet table ``<out_dir>/<name>``, and report its columns.

    Types are inferred from the files alone. All files must be there before any is written.
    The report has one row per column: its position, inferred type, rows, NULLs and distinct values.
    """
    def report(name: str) -> DataFrame:
        table = spark.read.parquet(f"{out_dir}/{name}")
        columns = spark.createDataFrame(
            [(i, column, KINDS[kind]) for i, (column, kind) in enumerate(table.dtypes, 1)],
            "position INT, column_name STRING, inferred_type STRING",
        )
        return column_audit(table, name).join(columns, "column_name").select(
            "table_name", "position", "column_name", "inferred_type", "row_count", "null_count", "distinct_count"
        )

    for name, table in [(name, read_csv_inferred(spark, f"{landing}/{name}")) for name in names]:
        table.write.parquet(f"{out_dir}/{name}")
    return reduce(DataFrame.unionByName, map(report, names))
