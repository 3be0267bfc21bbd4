"""Binary classification: split, tree ensembles, importances, scores and ROC metrics.

Models are MLlib's (split finding on executors, trees assembled on the driver).
ROC curves and AUC are computed from per-score counts: rows are first grouped by
(model, score), so ties and repeated scores collapse before any ordering work, and
the running sums use the range-partitioned ``running_totals``.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.functions.columns import indicator
from fieldlens.operators.relational import global_row_number, running_totals


SPLIT_BITS = 16  # so at most 65,536 counts reach the driver


class LabelNotBinary(ValueError):
    """The label column holds values other than 0 and 1."""


def feature_columns(df: DataFrame, key: str, label: str) -> list[str]:
    """Every column except the key and the label."""
    return [c for c in df.columns if c not in (key, label)]


def validate_binary_label(df: DataFrame, label: str) -> None:
    """Fail unless the label column holds only 0 and 1 (NULL included as a failure)."""
    bad = df.where(~F.col(label).isin(0, 1) | F.col(label).isNull()).limit(1).count()
    if bad:
        raise LabelNotBinary(f"label {label!r} must hold only 0 and 1")


def train_test_split(
    df: DataFrame, key: str, test_size: float = 0.25, seed: int = 42
) -> DataFrame:
    """(key, split): exactly ceil(test_size * n) rows are 'test'; ``key`` must be unique.

    Rows are ordered by a 64-bit hash of (seed, key), ties broken by the key, so the
    choice depends on the key and seed alone, not on partitioning or row order. Counts of
    the hash's leading bits tell in which narrow range the cut lies. Only the rows of that
    range are sorted, and every row is then compared with the cut where it stands.
    """
    place = F.struct(F.xxhash64(F.lit(seed), F.col(key)).alias("hash"), F.col(key).alias("key"))
    lead = F.shiftright(place["hash"], 64 - SPLIT_BITS)
    counts = df.groupBy(lead.alias("lead")).agg(F.count(F.lit(1)).alias("n")).orderBy("lead").collect()
    left = math.ceil(test_size * sum(r["n"] for r in counts))
    if left <= 0:
        return df.select(key, F.lit("train").alias("split"))
    for cut, n in counts:
        if left <= n:
            break
        left -= n
    last = df.where(lead == cut).select(place.alias("place")).orderBy("place").offset(left - 1).limit(1).first()["place"]
    edge = F.struct(F.lit(last["hash"]).alias("hash"), F.lit(last["key"]).cast(df.schema[key].dataType).alias("key"))
    return df.select(key, F.when(place <= edge, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def with_folds(df: DataFrame, features: Sequence[str], folds: int = 3, seed: int = 42) -> DataFrame:
    """``df`` with ``fold``, from 0. Rows with equal features share a fold, whatever their order."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    values = [F.col(c) + F.lit(0.0) for c in features]  # -0.0 and 0.0 are equal
    return df.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), *values), F.lit(folds)).cast("int"))


def training_partitions(rows: int) -> int:
    """Partitions for so many rows: some thousand rows each up to 8 partitions, then 200,000 rows each.

    Training runs hundreds of short jobs, and every partition brings its own statistics of
    every tree node to each of them, so few partitions are faster than many. Forests draw their samples partition by partition. Since the number depends on
    the rows alone, the same trees grow on any number of cores.
    """
    return max(1 + min(rows // 5_000, 7), rows // 200_000)


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Drop rows with a NULL feature and add the feature vector."""
    complete = df.dropna(subset=list(features))
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(complete)


def random_forest(label: str, seed: int = 1) -> RandomForestClassifier:
    """100 fully grown trees (the deepest MLlib allows), sqrt(features) per split.

    Deep trees train level by level; caching each row's node id (checkpointed every
    10 levels) avoids re-walking every tree from the root on each level, and a larger
    statistics budget lets more nodes split per pass over the data.
    """
    return RandomForestClassifier(
        labelCol=label, featuresCol="features", numTrees=100, maxDepth=30,
        featureSubsetStrategy="sqrt", minInstancesPerNode=1, seed=seed, maxBins=32,
        cacheNodeIds=True, maxMemoryInMB=1024, checkpointInterval=10,
    )


def gradient_boosting(label: str, seed: int = 1) -> GBTClassifier:
    """100 boosting stages of depth-3 trees, learning rate 0.1, log-loss.

    Walking such shallow trees again costs less than caching each row's node id.
    """
    return GBTClassifier(
        labelCol=label, featuresCol="features", maxIter=100, maxDepth=3, stepSize=0.1,
        lossType="logistic", seed=seed, maxBins=32, cacheNodeIds=False, checkpointInterval=10,
    )


def fit_together(spark: SparkSession, fits: Mapping[Hashable, tuple[Estimator, DataFrame]]) -> dict:
    """The fitted model of each (estimator, rows), trained at the same time.

    One training is a chain of short jobs that leaves cores idle between them; the jobs of
    the others fill these gaps.
    """
    with ThreadPoolExecutor(max(len(fits), 1)) as pool:
        started = {name: pool.submit(inheritable_thread_target(spark)(estimator.fit), rows) for name, (estimator, rows) in fits.items()}
        return {name: fit.result() for name, fit in started.items()}


def importance_table(spark: SparkSession, importances, names: Sequence[str], top: int = 20) -> DataFrame:
    """rank, feature, importance (x100, normalised to sum to 100), top ``top``."""
    vals = [float(importances[i]) for i in range(len(names))]
    total = sum(vals)
    rows = [(n, 100.0 * v / total if total > 0 else 0.0) for n, v in zip(names, vals)]
    df = spark.createDataFrame(rows, "feature STRING, importance DOUBLE")
    ranked = df.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(top)
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return ranked.select(F.row_number().over(order).alias("rank"), "feature", "importance")


def score(model, test: DataFrame, model_name: str, key: str, label: str, threshold: float = 0.5) -> DataFrame:
    """model, key, label, P(label = 1) and the prediction at score > threshold."""
    out = model.transform(test)
    p = vector_to_array(F.col("probability")).getItem(1)
    return out.select(
        F.lit(model_name).alias("model"),
        F.col(key),
        F.col(label).cast("int").alias(label),
        p.alias("score"),
    ).withColumn("predicted", indicator(F.col("score") > F.lit(threshold)))


def score_counts(scored: DataFrame, label: str, score_col: str = "score", group: str = "model") -> DataFrame:
    """Positives and negatives per (group, distinct score); NULL scores are left out."""
    return (
        scored.where(F.col(score_col).isNotNull())
        .groupBy(group, score_col)
        .agg(
            F.count_if(F.col(label) == 1).cast("long").alias("pos"),
            F.count_if(F.col(label) == 0).cast("long").alias("neg"),
        )
    )


def roc_points(scored: DataFrame, label: str, score_col: str = "score", group: str = "model") -> DataFrame:
    """ROC curve per group: (0, 0) then one point per distinct score, descending.

    fpr and tpr at threshold t are the shares of negatives and positives scoring at
    least t. Interior points collinear with both neighbours are dropped (exact test
    on integer counts); the first and last points are kept. Groups holding a single
    class give no rows.
    """
    counts = score_counts(scored, label, score_col, group)
    totals = counts.groupBy(group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = running_totals(
        counts.withColumn("one", F.lit(1).cast("long")), [group], [F.col(score_col).desc()],
        ["pos", "neg", "one"], prefix="cum_",
    )
    idx = cum.select(group, score_col, "pos", "neg", "cum_pos", "cum_neg", F.col("cum_one").alias("i"))
    nxt = idx.select(
        F.col(group).alias("_g"), (F.col("i") - 1).alias("_i"),
        F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"),
    )
    # One totals row per group (models or features, a handful): broadcast it so the
    # rows of one group are not all hashed to a single task.
    joined = idx.join(nxt, (F.col(group) == F.col("_g")) & (F.col("i") == F.col("_i")), "left").join(
        F.broadcast(totals), group
    )
    collinear = F.col("next_pos").isNotNull() & (
        F.col("neg") * F.col("next_pos") == F.col("pos") * F.col("next_neg")
    )
    kept = joined.where((F.col("P") > 0) & (F.col("N") > 0) & ~collinear).select(
        group,
        F.col(score_col).alias("threshold"),
        (F.col("cum_neg") / F.col("N")).alias("fpr"),
        (F.col("cum_pos") / F.col("P")).alias("tpr"),
    )
    origin = totals.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        group, F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    curve = origin.unionByName(kept)
    numbered = global_row_number(
        curve.withColumn("_origin", F.col("threshold").isNull()),
        [F.col("_origin").desc(), F.col("threshold").desc()],
        partition_by=[group],
        name="_p",
    )
    return numbered.select(group, (F.col("_p") - 1).cast("int").alias("point"), "threshold", "fpr", "tpr")


def auc(scored: DataFrame, label: str, score_col: str = "score", group: str = "model") -> DataFrame:
    """Area under the ROC curve per group: the share of (positive, negative) pairs in
    which the positive scores higher, ties counting one half. NULL for one class."""
    counts = score_counts(scored, label, score_col, group)
    cum = running_totals(counts, [group], [F.col(score_col).asc()], ["neg"], prefix="cum_")
    below = F.col("cum_neg") - F.col("neg")
    agg = cum.groupBy(group).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("neg"))).alias("U"),
    )
    return agg.select(
        group,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / (F.col("P") * F.col("N"))).alias("auc"),
    )


def confusion_matrix(scored: DataFrame, label: str, pred: str = "predicted", group: str = "model") -> DataFrame:
    """group x actual (0, 1) x predicted (0, 1) counts, zero cells included."""
    counts = scored.groupBy(
        group, F.col(label).cast("int").alias("actual"), F.col(pred).cast("int").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in (0, 1) for p in (0, 1)
    ])
    grid = scored.select(group).distinct().select(group, F.inline(cells))
    return grid.join(counts, [group, "actual", "predicted"], "left").select(
        group, "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def feature_auc(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Per feature: rows with a non-NULL value and the AUC of the raw value as a score."""
    long = df.select(label, *features).unpivot([label], list(features), "feature", "value").where(
        F.col("value").isNotNull()
    )
    n = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    a = auc(long, label, score_col="value", group="feature")
    return n.join(a, "feature").select("feature", F.col("n").cast("bigint").alias("n"), "auc")
