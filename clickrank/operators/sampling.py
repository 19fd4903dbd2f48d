"""Stratified splits and folds, class weights, and synthetic oversampling.

Ranking inside a class must not put the majority class in one task.  Users
are ordered by a seeded hash of their id; the top bits of that hash form
buckets, rows are ranked within (class, bucket), and a small per-bucket count
table supplies each bucket's offset.  Ordering by (bucket, hash, id) equals
ordering by (hash, id), so the rank is exact and does not depend on
partitioning or row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import stable_hash_key, stable_hash_unit
from clickrank.operators.neighbours import nearest_in_class
from clickrank.sources.tables import stored

HASH_BUCKET_BITS = 8
# synthetic copies of one row expanded per task
COPY_BLOCK = 100_000


def rank_within_class(df: DataFrame, label: str, key: str, seed: int = 42) -> DataFrame:
    """Add ``class_rank``: 0-based position of each row in its class by seeded hash, then key."""
    h = stable_hash_key(F.col(key), seed=seed)
    staged = df.withColumn("_h", h).withColumn(
        "_b", F.shiftright(F.col("_h"), 32 - HASH_BUCKET_BITS)
    )
    w = Window.partitionBy(label, "_b").orderBy("_h", key)
    staged = staged.withColumn("_r", F.row_number().over(w) - 1)
    buckets = staged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(label, "_b", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    return (
        staged.join(F.broadcast(offsets), [label, "_b"])
        .withColumn("class_rank", (F.col("_off") + F.col("_r")).cast("long"))
        .drop("_h", "_b", "_r", "_off")
    )


def holdout_quotas(df: DataFrame, label: str, fraction: float) -> DataFrame:
    """Per-class hold-out sizes: floor(f * n_c), plus one for the classes with
    the largest fractional parts (ties by label) until ceil(f * n) is reached.

    Decimal arithmetic keeps 0.2 * n exact.  The windows run over the class
    table, one row per class.
    """
    f = F.lit(Decimal(str(fraction))).cast("decimal(20,10)")
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    exact = counts.select(label, "n_c", (f * F.col("n_c")).alias("_x"))
    exact = exact.select(
        label, "n_c", F.floor("_x").cast("long").alias("_base"), (F.col("_x") - F.floor("_x")).alias("_frac")
    )
    total = Window.partitionBy()
    ranked = exact.select(
        "*",
        F.ceil(f * F.sum("n_c").over(total)).cast("long").alias("_target"),
        F.sum("_base").over(total).alias("_base_total"),
        F.row_number().over(Window.orderBy(F.desc("_frac"), F.col(label))).alias("_pos"),
    )
    extra = F.when(F.col("_pos") <= F.col("_target") - F.col("_base_total"), 1).otherwise(0)
    return ranked.select(label, "n_c", (F.col("_base") + extra).cast("long").alias("quota"))


def stratified_split(
    df: DataFrame, label: str, key: str, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` = holdout for exactly ceil(fraction * n) rows, keeping class shares."""
    labelled = df.filter(F.col(label).isNotNull())
    quotas = holdout_quotas(labelled, label, fraction)
    ranked = rank_within_class(labelled, label, key, seed)
    return (
        ranked.join(F.broadcast(quotas.select(label, "quota")), label)
        .withColumn(
            "split", F.when(F.col("class_rank") < F.col("quota"), "holdout").otherwise("train")
        )
        .drop("quota", "class_rank")
    )


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1; within a class fold sizes differ by at most one."""
    labelled = df.filter(F.col(label).isNotNull())
    return (
        rank_within_class(labelled, label, key, seed)
        .withColumn("fold", (F.col("class_rank") % k).cast("int"))
        .drop("class_rank")
    )


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (K * n_c): every class gets the same total weight."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    tot = F.broadcast(counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k")))
    return counts.crossJoin(tot).select(
        label, "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight")
    )


def with_class_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    w = class_weights(df, label).select(label, F.col("weight").alias(weight_col))
    return df.join(F.broadcast(w), label)


# --------------------------------------------------------------------------
# Synthetic oversampling (SMOTE) between same-class neighbours
# --------------------------------------------------------------------------


def near_neighbours(df: DataFrame, label: str, key: str, features: list[str], k: int = 5, window: int = 32) -> DataFrame:
    """Up to ``k`` near same-class rows, found among those close along the feature with the widest range.

    Rows are sorted along it and compared within blocks of ``window`` ranks and
    the two adjoining ones, so the cost per row does not grow with the class.
    Output as of ``nearest_in_class``.
    """
    rows = df.select(key, label, *features)
    spans = rows.agg(*[(F.max(c) - F.min(c)).alias(c) for c in features]).first()
    sort_col = max(features, key=lambda c: spans[c] or 0.0)
    # the number of a sorted range in the upper bits, the place in it in the lower 33
    order = [label, sort_col, key]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    block = F.floor(F.col("_at") / window)
    asking = placed.select(F.col(key).alias("_q"), label, F.explode(F.array(block - 1, block, block + 1)).alias("_b"), *[F.col(c).alias(f"q_{c}") for c in features])
    apart = F.sqrt(sum((F.col(f"q_{c}") - F.col(c)) ** 2 for c in features))
    pairs = asking.join(placed.withColumn("_b", block), [label, "_b"]).filter(F.col("_q") != F.col(key)).select("_q", apart.alias("d"), F.col(key).alias("c"))
    nearest = pairs.withColumn("_r", F.row_number().over(Window.partitionBy("_q").orderBy("d", "c"))).filter(F.col("_r") <= k)
    found = nearest.groupBy("_q").agg(F.array_sort(F.collect_list(F.struct("d", "c"))).alias("nn"))
    none = F.array().cast(f"array<{df.schema[key].dataType.simpleString()}>")
    return rows.join(found, F.col(key) == F.col("_q"), "left").select(key, label, F.coalesce("nn.c", none).alias("neighbours"))


def smote(
    df: DataFrame,
    label: str,
    key: str,
    features: list[str],
    k: int = 5,
    seed: int = 42,
    exact: bool = True,
) -> DataFrame:
    """Raise every class to the largest class size with synthetic rows.

    Each synthetic row of class c is x + u * (y - x): x an original class-c
    row (``source_id``), y one of x's min(k, n_c - 1) exact nearest class-c
    neighbours and u in [0, 1), both drawn from a seeded hash, so the result
    does not depend on partitioning.  A class of one row is copied.
    Originals are kept with ``synthetic`` false.
    """
    base = df.select(key, label, *[F.col(c).cast("double").alias(c) for c in features])
    counts = base.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.agg(F.max("_n").alias("_max"))
    need = counts.crossJoin(F.broadcast(top)).select(label, "_n", (F.col("_max") - F.col("_n")).alias("_need"))
    nn = (nearest_in_class if exact else near_neighbours)(base, label, key, features, k)
    ranked = rank_within_class(base, label, key, seed).join(F.broadcast(need), label)
    per_row = (F.floor(F.col("_need") / F.col("_n")) + F.when(F.col("class_rank") < F.col("_need") % F.col("_n"), 1).otherwise(0)).cast("int")
    src = ranked.withColumn("_copies", per_row).filter(F.col("_copies") > 0).join(nn.select(key, "neighbours"), key)
    # a row of a tiny class may need millions of copies: split them into
    # blocks, spread the blocks over the cluster, then expand each block
    block = F.lit(COPY_BLOCK)
    blocks = src.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / block))).alias("_blk"))
    spread = blocks.repartition(key, "_blk")
    first = F.col("_blk") * block
    last = F.least(first + block, F.col("_copies")) - 1
    draws = spread.select("*", F.explode(F.sequence(first, last)).alias("_j"))
    n_nb = F.size("neighbours")
    pick = F.when(n_nb > 0, F.element_at("neighbours", (F.pmod(stable_hash_key(key, "_j", seed=seed), n_nb) + 1).cast("int")))
    draws = draws.withColumn("_y", pick).withColumn("_u", stable_hash_unit(key, "_j", F.lit("u"), seed=seed))
    y = base.select(F.col(key).alias("_y"), *[F.col(c).alias(f"_y_{c}") for c in features])
    joined = draws.join(y, "_y", "left")
    synth = joined.select(
        F.lit(None).cast("string").alias("id"),
        F.col(key).alias("source_id"),
        label,
        *[
            F.when(F.col("_y").isNull(), F.col(c)).otherwise(F.col(c) + F.col("_u") * (F.col(f"_y_{c}") - F.col(c))).alias(c)
            for c in features
        ],
        F.lit(True).alias("synthetic"),
    )
    originals = base.select(
        F.col(key).alias("id"), F.lit(None).cast("string").alias("source_id"), label, *features, F.lit(False).alias("synthetic")
    )
    return originals.unionByName(synth)


def class_skew(df: DataFrame, label: str) -> float:
    """Ratio of the largest to the smallest class size (one aggregate)."""
    row = (
        df.filter(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg((F.max("n") / F.min("n")).alias("r"))
        .first()
    )
    return float(row["r"] or 1.0)


def balance_if_skewed(
    df: DataFrame, label: str, key: str, features: list[str], ratio: float = 10.0, k: int = 5, seed: int = 42
) -> DataFrame:
    """SMOTE when the largest class is more than ``ratio`` times the smallest;
    otherwise the rows pass through unchanged (in the same output layout)."""
    if class_skew(df, label) > ratio:
        return smote(df, label, key, features, k, seed)
    return df.filter(F.col(label).isNotNull()).select(
        F.col(key).alias("id"),
        F.lit(None).cast("string").alias("source_id"),
        label,
        *[F.col(c).cast("double").alias(c) for c in features],
        F.lit(False).alias("synthetic"),
    )
