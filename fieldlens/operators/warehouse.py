"""Catalog table maintenance on Parquet tables: create, load, clone, alter, update, promote.

Parquet tables have no in-place UPDATE or zero-copy CLONE, so updates are
copy-on-write (compute into a staging table, swap it in) and a clone is a full copy.
Renames are catalog operations. ``promote`` is a guarded sequence, not an atomic
transaction: production is renamed to a backup first, restored if the second rename
fails, and the backup is dropped only after success.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldlens.session import unique_name
from fieldlens.sources.delimited import read_delimited
from fieldlens.sources.landing import list_landed_files


def sibling_name(table: str, prefix: str) -> str:
    """A fresh unique table name in the same database as ``table``."""
    db, _, name = table.rpartition(".")
    fresh = unique_name(f"{name}_{prefix}")
    return f"{db}.{fresh}" if db else fresh


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """A catalog database whose tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def create_table(
    spark: SparkSession, table: str, schema: StructType, bucket_by: str | None = None, buckets: int = 0
) -> None:
    """An empty typed Parquet table (created only if absent).

    With ``bucket_by``, rows are hash-bucketed and sorted on that column when
    written, so later joins and aggregations on it between tables bucketed the same
    way read matching buckets directly, with no shuffle and no sort.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    layout = ""
    if bucket_by:
        layout = f" CLUSTERED BY (`{bucket_by}`) SORTED BY (`{bucket_by}`) INTO {buckets} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{layout}")


def load_table(df: DataFrame, table: str, schema: StructType, bucket_by: str | None = None, buckets: int = 0) -> None:
    """Replace the table's rows with ``df``, matched to the declared columns by position."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{table}: {len(df.columns)} fields for {len(schema.fields)} columns")
    typed = df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
    if bucket_by:  # each task then writes one bucket, so there is one file for each
        typed = typed.repartition(buckets, bucket_by)
    typed.write.insertInto(table, overwrite=True)


def clone_table(spark: SparkSession, src: str, dst: str) -> None:
    """An independent working copy of ``src`` (a full copy; Parquet has no zero-copy clone)."""
    spark.sql(f"CREATE TABLE {dst} USING parquet AS SELECT * FROM {src}")


def add_column(spark: SparkSession, table: str, name: str, type_: str) -> None:
    """Add a column that reads as NULL for existing rows."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{name}` {type_})")


def update_table(spark: SparkSession, table: str, assignments: Mapping[str, Column]) -> None:
    """Recompute columns for every row: write the new version to a staging table, then
    swap it in place of the old one."""
    staged_full = sibling_name(table, "staged")
    current = spark.table(table)
    new = current.withColumns({k: v.cast(current.schema[k].dataType) for k, v in assignments.items()})
    new.write.format("parquet").saveAsTable(staged_full)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {staged_full} RENAME TO {table}")


def promote(
    spark: SparkSession, dev: str, prod: str, between: Callable[[], None] | None = None
) -> None:
    """Make ``dev`` the production table ``prod``; drop the old production last.

    On any failure after production was moved aside it is restored and the error is
    raised again. ``between`` runs between the two renames (a hook for checks).
    """
    backup = sibling_name(prod, "backup")
    spark.sql(f"ALTER TABLE {prod} RENAME TO {backup}")
    try:
        if between is not None:
            between()
        spark.sql(f"ALTER TABLE {dev} RENAME TO {prod}")
    except Exception:
        spark.sql(f"ALTER TABLE {backup} RENAME TO {prod}")
        raise
    spark.sql(f"DROP TABLE {backup}")


def row_count(spark: SparkSession, table: str) -> int:
    """Number of rows in a catalog table."""
    return spark.table(table).count()


def create_loadable_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """An empty table for ``copy_into`` (created only if absent).

    ``table`` is a view of the rows in ``<table>_rows`` whose load is in ``<table>_loaded_files``.
    So the rows of a load and the record of its files appear together, with the record's one
    small file. Rows of a load that stopped before it are never seen.
    """
    names = ", ".join(f"`{f.name}`" for f in schema.fields)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table}_rows ({columns}, load_id STRING) USING parquet PARTITIONED BY (load_id)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table}_loaded_files (path STRING, bytes BIGINT, load_id STRING) USING parquet")
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {names} FROM {table}_rows "
              f"WHERE load_id IN (SELECT load_id FROM {table}_loaded_files)")


def strict_cast(value: Column, field: StructField) -> Column:
    """The value as the field's type; text that is none fails the job, whatever the session's settings."""
    typed = value.try_cast(field.dataType)
    fault = F.concat(F.lit(f"{field.name} is not of type {field.dataType.simpleString()}: "), value.cast("string"))
    return F.when(typed.isNull() & value.isNotNull(), F.raise_error(fault)).otherwise(typed).alias(field.name)


def copy_into(
    spark: SparkSession,
    table: str,
    uri: str,
    fields: Sequence[str],
    fmt: str = "comma",
    transform: Callable[[DataFrame], DataFrame] | None = None,
    glob: str | None = None,
) -> int:
    """Append every not-yet-loaded delimited file under ``uri`` to a loadable table.

    A file's fields are text under the names ``fields``, by position. ``transform`` may map
    them to the table's columns, which they then must fit by position and type. A malformed
    row fails the load and leaves the table as it was. Files are known by their path, so
    loading them again adds nothing. Returns the number of files loaded; their paths pass
    through the driver, as for any read of listed files.
    """
    rows, ledger = f"{table}_rows", f"{table}_loaded_files"
    fresh = list_landed_files(spark, uri, glob).join(spark.table(ledger), "path", "left_anti").select("path", "bytes").collect()
    if not fresh:
        return 0
    load_id = uuid.uuid4().hex
    raw = StructType([StructField(name, StringType()) for name in fields])
    loaded = read_delimited(spark, [f.path for f in fresh], raw, fmt)
    if transform is not None:
        loaded = transform(loaded)
    target = spark.table(table).schema.fields
    typed = loaded.select(*[strict_cast(F.col(c), f) for c, f in zip(loaded.columns, target, strict=True)], F.lit(load_id).alias("load_id"))
    typed.write.insertInto(rows)
    record = spark.createDataFrame([(f.path, f.bytes, load_id) for f in fresh], "path STRING, bytes BIGINT, load_id STRING")
    record.coalesce(1).write.insertInto(ledger)
    return len(fresh)


def column_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, distinct values and, for text, the total length in characters.

    All columns are counted in one scan. Long values are compared by their SHA-256, so they
    never travel.
    """
    def value(field: StructField) -> Column:
        text = F.col(field.name).cast("string")
        known = F.when(F.octet_length(text) > 64, F.concat(F.lit("long value "), F.sha2(text, 256))).otherwise(text)
        length = F.length(text).cast("bigint") if isinstance(field.dataType, StringType) else F.lit(None).cast("bigint")
        return F.struct(F.lit(field.name).alias("column_name"), known.alias("value"), length.alias("length"))

    is_text = F.col("column_name").isin([f.name for f in df.schema.fields if isinstance(f.dataType, StringType)])
    values = df.select(F.inline(F.array(*map(value, df.schema.fields)))).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("length")
    )
    counted = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"), F.coalesce(F.sum("length"), F.lit(0)).alias("length"),
    )
    names = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "column_name STRING")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")]
    return names.join(counted, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", *counts, F.when(is_text, F.coalesce("length", F.lit(0))).alias("text_length")
    )
