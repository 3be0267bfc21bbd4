"""Delimited-file readers for landed forum extracts.

The landing format: one header line, fields optionally enclosed in double quotes
(a doubled quote inside is a literal quote), no trimming, and an empty field is NULL.
Free-text fields may hold the delimiter, quotes and newlines, so records may span
lines; ``multi_line`` turns that on (such files cannot be split across tasks, so
extracts should land as many moderate files rather than one huge one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from fieldlens.session import MissingInputError

DELIMITERS = {"comma": ",", "pipe": "|", "tab": "\t"}


def landing_options(sep: str, multi_line: bool = True, mode: str = "FAILFAST") -> dict[str, str]:
    """CSV reader options for the landing format with separator ``sep``."""
    return {
        "sep": sep,
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "multiLine": str(multi_line).lower(),
        "mode": mode,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def write_delimited(df: DataFrame, path: str, fmt: str = "comma") -> None:
    """Land ``df`` as files with a header line, from which every value but '' reads back unchanged.

    Values are written as Spark casts them to text, so times keep their microseconds.
    """
    options = landing_options(DELIMITERS.get(fmt, fmt)) | {"quoteAll": "true", "emptyValue": ""}
    df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]).write.options(**options).csv(path)


def read_delimited(
    spark: SparkSession, path, schema: StructType, fmt: str = "comma", multi_line: bool = True,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read landed files with a declared schema; a malformed row fails the load."""
    sep = DELIMITERS.get(fmt, fmt)
    return spark.read.schema(schema).options(**landing_options(sep, multi_line, mode)).csv(path)


WHOLE = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"


def inferred_types(rows: DataFrame) -> dict[str, str]:
    """The narrowest type that holds every value of each text column, from one scan.

    BIGINT for whole numbers (DECIMAL(38,0) if some pass 64 bits), DOUBLE for other numbers,
    else STRING, also for a column without values. Dates and truth values stay text.
    """
    checks = []
    for i, name in enumerate(rows.columns):
        c = F.col(f"`{name}`")
        checks += [F.bool_and(c.rlike(WHOLE)).alias(f"whole{i}"), F.bool_and(c.rlike(NUMBER)).alias(f"number{i}"),
                   F.bool_and(F.when(c.isNotNull(), c.try_cast("bigint").isNotNull())).alias(f"fits{i}")]
    found = rows.agg(*checks).first()
    types = {}
    for i, name in enumerate(rows.columns):
        if found[f"whole{i}"]:
            types[name] = "bigint" if found[f"fits{i}"] else "decimal(38,0)"
        else:
            types[name] = "double" if found[f"number{i}"] else "string"
    return types


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Comma-delimited files by their header line, with inferred column types.

    A missing file is an error that names it.
    """
    try:
        rows = spark.read.options(**landing_options(",")).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"input file not found: {path}") from exc
        raise
    return rows.select([F.col(f"`{name}`").cast(kind).alias(name) for name, kind in inferred_types(rows).items()])
