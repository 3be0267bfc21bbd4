"""Comment files: JSON arrays of comment objects, landed one file per delivery.

A payload is parsed into a VARIANT. Where that fails, because the array exceeds the type's
size limit or one element repeats a key, the array is split first and each element parsed
alone. A payload that is not exactly one JSON array is quarantined with its file name. Array
elements become one raw VARIANT row each, and typed fields are read from the element's
top-level keys on demand (schema on read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The typed fields of a comment and their types.
COMMENT_FIELDS = (
    ("comment_id", "bigint"),
    ("creation_date", "timestamp_ntz"),
    ("post_id", "bigint"),
    ("score", "bigint"),
    ("text", "string"),
    ("user_id", "bigint"),
)


# Largest number of superseded deliveries sent to every task as a broadcast set.
MAX_BROADCAST_REDELIVERIES = 5_000_000


def first_delivery_per_file(batches: DataFrame) -> DataFrame:
    """One row per file name: its earliest delivery (lowest batch id).

    Only the narrow (file_name, batch_id) columns are shuffled to find the later
    deliveries of repeated names; those batch ids (a small share of all files) are
    then removed with a broadcast anti-join, so payloads never move. Above the
    broadcast bound the same anti-join runs as a shuffle join.
    """
    keys = batches.select("file_name", "batch_id")
    repeated = (
        keys.groupBy("file_name")
        .agg(F.min("batch_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    later = keys.join(repeated, "file_name").where(F.col("batch_id") != F.col("first_id")).select("batch_id")
    side = F.broadcast(later) if later.count() <= MAX_BROADCAST_REDELIVERIES else later
    return batches.join(side, "batch_id", "left_anti").select("batch_id", "file_name", "arrived_at", "payload")


# What plain JSON forbids and Spark's JSON functions allow by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _sole_array(text: Column, kind: str) -> Column:
    """The elements, as array<kind>, of a text that is exactly one JSON array; else NULL."""
    whole = F.concat(F.lit('{"file":['), text, F.lit("]}"))
    values = F.when(F.json_object_keys(whole) == F.array(F.lit("file")), F.from_json(whole, f"file array<array<{kind}>>", STRICT)["file"])
    return F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, v[0]))[0]  # parses once for both uses


def _split_elements(payload: Column) -> Column:
    """The elements, as array<variant>, of a payload of which one repeats a key; NULL if it is no JSON array.

    Splitting gives a string and an object with the same text alike. So the payload is split
    twice, the second time with a blank before each brace that starts a string. Elements that
    are no objects have no fields, and become JSON nulls.
    """
    fields = ", ".join(f"{name} string" for name, _ in COMMENT_FIELDS)
    marked = F.regexp_replace(payload, r'"(\{|\\u007[bB])', '" $1')
    return F.zip_with(_sole_array(payload, "string"), _sole_array(marked, "string"), lambda text, kind: F.when(
        kind.startswith("{"), F.coalesce(F.try_parse_json(text), F.to_variant_object(F.from_json(text, fields)))
    ).otherwise(F.parse_json(F.lit("null"))))


def parse_payloads(files: DataFrame) -> DataFrame:
    """Add ``elements``: the payload's top-level JSON array as array<variant>, or
    NULL when the payload is anything but exactly one JSON array.

    Of an element that repeats a key, only the typed fields stay, each with its last value.
    """
    # Within an array of an object, text before or after the payload's array is an error or a further value.
    doc = F.try_parse_json(F.concat(F.lit('{"file":['), F.col("payload"), F.lit("]}")))
    held = F.try_variant_get(doc, "$", "map<string,variant>")
    values = F.try_variant_get(doc, "$.file", "array<variant>")
    one = F.when((F.size(held) == 1) & (F.size(values) == 1), F.try_variant_get(values[0], "$", "array<variant>"))
    return files.withColumn("elements", F.when(
        doc.isNull(), F.coalesce(_sole_array(F.col("payload"), "variant"), _split_elements(F.col("payload")))
    ).otherwise(one))


def quarantine_reason() -> Column:
    """Why a parsed payload has no elements."""
    return F.when(F.expr("try_parse_json(payload)").isNull(), F.lit("payload is not valid JSON")).otherwise(
        F.lit("payload is not a JSON array")
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Deliveries whose payload is not a JSON array, with the reason."""
    return parsed.where(F.col("elements").isNull()).select(
        "batch_id", "file_name", "arrived_at", quarantine_reason().alias("reason")
    )


def raw_comments(parsed: DataFrame) -> DataFrame:
    """One row per array element: (file_name, batch_id, element_index, v VARIANT)."""
    return parsed.where(F.col("elements").isNotNull()).select(
        "file_name", "batch_id", F.posexplode("elements").alias("element_index", "v")
    )


def _integer_field(v: Column, key: str) -> Column:
    # Through a wide decimal so numbers written as text cast, and fractions round
    # half away from zero (1.5 -> 2) instead of truncating.
    exact = F.try_variant_get(v, f"$.{key}", "decimal(38,18)")
    return F.round(exact, 0).try_cast("bigint")


def typed_comments(raw: DataFrame, v: str = "v") -> DataFrame:
    """Typed comment rows read from each element's top-level keys (case-sensitive).

    A missing key, JSON null, wrong-case key or uncastable value gives NULL.
    Timestamps are ISO text with 'T' or a space between date and time.
    """
    col = F.col(v)
    out = []
    for name, typ in COMMENT_FIELDS:
        if typ == "bigint":
            out.append(_integer_field(col, name).alias(name))
        elif typ == "timestamp_ntz":
            text = F.try_variant_get(col, f"$.{name}", "string")
            out.append(text.try_cast("timestamp_ntz").alias(name))
        else:
            out.append(F.try_variant_get(col, f"$.{name}", "string").alias(name))
    return raw.select(*out)


def typed_view_sql(raw_table: str) -> str:
    """SQL text of the typed comments view over a raw one-variant-per-comment table."""
    cols = []
    for name, typ in COMMENT_FIELDS:
        if typ == "bigint":
            cols.append(
                f"try_cast(round(try_variant_get(v, '$.{name}', 'decimal(38,18)'), 0) AS BIGINT) AS {name}"
            )
        elif typ == "timestamp_ntz":
            cols.append(f"try_cast(try_variant_get(v, '$.{name}', 'string') AS TIMESTAMP_NTZ) AS {name}")
        else:
            cols.append(f"try_variant_get(v, '$.{name}', 'string') AS {name}")
    return f"SELECT {', '.join(cols)} FROM {raw_table}"


def read_json_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed ``.json`` files, each one JSON array, as one variant row per element."""
    files = spark.read.format("text").option("wholetext", "true").load(path).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("payload")
    )
    parsed = parse_payloads(files.withColumn("batch_id", F.lit(None).cast("bigint")))
    return raw_comments(parsed)
