"""How far the values of groups of rows have moved away from those of a base population.

Both measures lie between 0 (equal distributions) and 1 (nothing in common), and
do not change when one side has every row twice.  Equal values are counted first,
so a very common one is a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.session import checkpoint_root


def _counts(rows: DataFrame, *by: str) -> DataFrame:
    return rows.filter(F.col("value").isNotNull()).groupBy(*by, "value").agg(F.count(F.lit(1)).alias("n"))


def share_drift(rows: DataFrame, base: DataFrame, group: str) -> DataFrame:
    """(group, input, drift): half the sum of the differences between the two sides' shares of every value.

    ``rows`` has the columns ``group``, ``input`` and ``value``; ``base`` has ``input``
    and ``value``.  What one side has too much of, the other has too little of, so
    the values that a group has itself tell the whole difference.
    """
    theirs = _counts(base, "input")
    theirs = theirs.withColumn("base_share", F.col("n") / F.sum("n").over(Window.partitionBy("input"))).drop("n")
    ours = _counts(rows, group, "input")
    ours = ours.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(group, "input")))
    more = F.greatest(F.col("share") - F.coalesce("base_share", F.lit(0.0)), F.lit(0.0))
    return ours.join(theirs, ["input", "value"], "left").groupBy(group, "input").agg(F.least(F.sum(more), F.lit(1.0)).alias("drift"))


def cumulative_drift(rows: DataFrame, base: DataFrame, group: str) -> DataFrame:
    """(group, input, drift): the largest difference, over all x, between the two sides' shares of values up to x.

    Columns as for ``share_drift``, with numbers as values.  A group's share only
    changes at its own values, so the difference is largest at one of them or
    just before it.  Values are sorted into ranges, and every range is summed on
    its own after the sizes of those before it.
    """
    checkpoint_root(rows.sparkSession)
    ours = _counts(rows, group, "input").select(group, "input", "value", "n", F.lit(0).cast("long").alias("base_n"))
    theirs = _counts(base, "input").select(F.lit(None).cast(rows.schema[group].dataType).alias(group), "input", "value", F.lit(0).cast("long").alias("n"), F.col("n").alias("base_n"))
    # the checkpoint fixes which range a value is in
    ranged = ours.unionByName(theirs).repartitionByRange("input", "value").withColumn("range", F.spark_partition_id()).checkpoint()

    def sizes(count: str, *by: str) -> DataFrame:
        before = F.sum("rows").over(Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
        whole = F.sum("rows").over(Window.partitionBy(*by))
        table = ranged.groupBy(*by, "range").agg(F.sum(count).alias("rows"))
        return table.select(*by, "range", F.coalesce(before, F.lit(0)).alias(f"{count}_before"), whole.alias(f"{count}_total"))

    in_range = Window.partitionBy("input", "range")
    placed = (
        ranged.withColumn("base_upto", F.sum("base_n").over(in_range.orderBy("value")))
        .withColumn("base_here", F.sum("base_n").over(Window.partitionBy("input", "range", "value")))
        .filter("n > 0")
        .withColumn("upto", F.sum("n").over(Window.partitionBy(group, "input", "range").orderBy("value")))
        .join(sizes("base_n", "input"), ["input", "range"])
        .join(sizes("n", group, "input"), [group, "input", "range"])
    )
    upto = (F.col("n_before") + F.col("upto")) / F.col("n_total")
    below = (F.col("n_before") + F.col("upto") - F.col("n")) / F.col("n_total")
    base_upto = F.try_divide(F.col("base_n_before") + F.col("base_upto"), "base_n_total")
    base_below = F.try_divide(F.col("base_n_before") + F.col("base_upto") - F.col("base_here"), "base_n_total")
    return placed.groupBy(group, "input").agg(F.max(F.greatest(F.abs(upto - base_upto), F.abs(below - base_below))).alias("drift"))
