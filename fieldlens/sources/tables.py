"""Reading the input tables.

Every input is one Parquet table ``<tables_dir>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan of each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fieldlens.session import MissingInputError

FORUM_TABLES = (
    "forum_users",
    "forum_posts",
    "forum_post_history",
    "forum_votes",
    "forum_badges",
    "forum_tags",
    "forum_comment_batches",
)

ANALYSIS_TABLES = (
    "restaurant_reviews",
    "word_lists",
    "hotel_spend",
    "taxi_rides",
    "wine_samples",
)

ALL_INPUT_TABLES = FORUM_TABLES + ANALYSIS_TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet file of input table ``name``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; a missing table is a clear error, not an empty result."""
    try:
        return spark.read.parquet(table_path(tables_dir, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"input table {name!r} not found under {tables_dir}") from exc
        raise


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: the table's name, row count (repeats included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        F.col("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def table_shapes(spark: SparkSession, tables_dir: str, names=ALL_INPUT_TABLES) -> DataFrame:
    """Row and column counts of several tables, computed in one job (one scan each)."""
    parts = [table_shape(read_table(spark, tables_dir, n), n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
