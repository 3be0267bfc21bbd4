"""Relational building blocks shared by the jobs.

The two that matter for scale are ``running_totals`` and ``global_row_number``: a
window ordered over a whole table, with no partition key, runs in one task. Here the
rows are range-partitioned on the sort key instead, each slice is summed, the small
table of slice totals gives every slice its offset, and a window inside each slice
finishes the job. The result is exact and every step is distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.session import ensure_checkpointing


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based INT rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own
    top k and only k rows per task reach the final merge. The rank is then numbered
    over those at most k rows.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias(rank_col), *top.columns)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The best ``n`` rows of each group, ranked 1..n (a window partitioned by group)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame whose scan yields fewer partitions than there are cores.

    CPU-heavy per-row work (text scoring) on a small input file would otherwise run
    in one task. Inputs that already have enough partitions, as any large table
    does, pass through without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to reliable checkpoint storage and continue from the written copy.

    Cuts the lineage (a lost executor recomputes from the checkpoint, not from the
    sources) and lets several downstream jobs read the result once computed. The
    input is persisted while the checkpoint is written so it is computed only once.
    """
    ensure_checkpointing(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def safe_pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as DOUBLE, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    sums: Sequence[str],
    prefix: str = "cum_",
    slices: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` within each ``partition_by`` group.

    ``order_by`` must order the rows of a group totally (add a unique key as the
    last sort column when values can tie). Rows are range-partitioned on
    (partition_by, order_by); the checkpoint pins which slice each row lands in so
    that slice totals and slice windows agree, and it cuts the lineage.
    """
    spark = df.sparkSession
    n = slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    sort_keys = _as_cols(partition_by) + list(order_by)
    ranged = materialize(df.repartitionByRange(n, *sort_keys).withColumn("_slice", F.spark_partition_id()))
    totals = ranged.groupBy("_slice", *partition_by).agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sums]
    )
    before = Window.partitionBy(*partition_by).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "_slice",
        *partition_by,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    cond = F.col("r._slice") == F.col("o._slice")
    for p in partition_by:
        cond = cond & F.col(f"r.{p}").eqNullSafe(F.col(f"o.{p}"))
    joined = ranged.alias("r").join(offsets.alias("o"), cond, "inner").select(
        "r.*", *[F.col(f"o._off_{c}") for c in sums]
    )
    inside = Window.partitionBy("_slice", *partition_by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = joined.select(
        *df.columns,
        *[(F.sum(c).over(inside) + F.col(f"_off_{c}")).alias(f"{prefix}{c}") for c in sums],
    )
    return out


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
) -> DataFrame:
    """1-based BIGINT row numbers in ``order_by`` order (within ``partition_by`` groups), exact.

    ``order_by`` must be a total order; ties would make the numbering arbitrary.
    """
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    numbered = running_totals(ones, partition_by, order_by, ["_one"], prefix="_rn")
    return numbered.withColumn(name, F.col("_rn_one")).drop("_one", "_rn_one")


def crosstab(
    df: DataFrame, row: str, col: str, values: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """Counts of ``row`` x ``col`` pivoted wide, one zero-filled column per listed value.

    The values are listed up front so Spark skips the distinct-values pass and every
    column exists even when a value never occurs.
    """
    names = list(names or values)
    aggs = [
        F.count_if(F.col(col) == F.lit(v)).alias(n) for v, n in zip(values, names, strict=True)
    ]
    return df.groupBy(row).agg(*aggs)


def histogram(
    df: DataFrame, value: str, lo: float, hi: float, bins: int, count_name: str = "count"
) -> DataFrame:
    """Equal-width histogram over [lo, hi]; the last bin also holds ``hi``.

    Bin i covers [lo + i*w, lo + (i+1)*w) with the edges computed exactly as written;
    the floor-based index is corrected against those edges so values sitting on a
    floating-point edge land in the right bin. Empty bins appear with 0.
    """
    w = (hi - lo) / bins
    x = F.col(value)
    guess = F.floor((x - F.lit(lo)) / F.lit(w)).cast("int")

    def low_edge(i: Column) -> Column:
        return F.lit(lo) + i.cast("double") * F.lit(w)

    fixed = (
        F.when(x < low_edge(guess), guess - 1)
        .when(x >= low_edge(guess + 1), guess + 1)
        .otherwise(guess)
    )
    idx = F.when(x == F.lit(hi), F.lit(bins - 1)).otherwise(F.least(fixed, F.lit(bins - 1)))
    counts = (
        df.where(x.isNotNull() & (x >= F.lit(lo)) & (x <= F.lit(hi)))
        .select(idx.alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    spark = df.sparkSession
    grid = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id").cast("double") * F.lit(w)).alias("bin_low"),
        (F.lit(lo) + (F.col("id") + 1).cast("double") * F.lit(w)).alias("bin_high"),
    )
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select("bin", "bin_low", "bin_high", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))
    )


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var: str, val: str) -> DataFrame:
    """Wide to long: one row per id and value column."""
    return df.unpivot(list(ids), list(values), var, val)
