"""Ranking and evaluation over class-probability vectors.

A scored table has one row per (model, user) with ``probabilities``, an
array in label order.  Ranking sorts that array inside the row, so top-k
and the true label's rank need no shuffle; metrics are aggregates over
(model, label, prediction) counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import (
    argmax_label,
    label_array,
    literal_map,
    ndcg_gain,
    round_half_up,
    top_k_structs,
    true_rank,
)
from clickrank.functions.vocab import LABELS

TREE_MODELS = ["boost_d6", "boost_d7", "forest"]


def top_k_rows(scored: DataFrame, keys: Sequence[str], k: int = 5, labels=LABELS) -> DataFrame:
    """k rows per scored row: rank 1..k, country and probability, best first."""
    return scored.select(
        *keys, F.posexplode(top_k_structs("probabilities", k, labels)).alias("_pos", "_s")
    ).select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_s.label").alias("country"),
        F.col("_s.p").alias("probability"),
    )


def top_k_array(probs, k: int = 5, labels=LABELS, digits: int | None = None, with_rank: bool = False):
    """The k best entries as an array of struct(country, probability) (optionally rank)."""
    def entry(s, i):
        p = F.round(s["p"], digits) if digits is not None else s["p"]
        fields = [s["label"].alias("country"), p.alias("probability")]
        if with_rank:
            fields = [(i + 1).cast("int").alias("rank"), *fields]
        return F.struct(*fields)

    return F.transform(top_k_structs(probs, k, labels), entry)


def soft_vote(scores: DataFrame, models: Sequence[str] = TREE_MODELS, labels=LABELS) -> DataFrame:
    """Element-wise mean of the given models' vectors per user scored by all of them.

    Each user's group holds at most one row per model, so the collected list
    is bounded by the number of models.
    """
    picked = scores.filter(F.col("model_name").isin(list(models)))
    grouped = picked.groupBy("user_id").agg(
        F.min("split").alias("split"),
        F.count_distinct("model_name").alias("_m"),
        F.array_sort(F.collect_list(F.struct("model_name", "probabilities"))).alias("_v"),
    ).filter(F.col("_m") == len(models))
    total = F.col("_v")[0]["probabilities"]
    for i in range(1, len(models)):
        total = F.zip_with(total, F.col("_v")[i]["probabilities"], lambda a, b: a + b)
    mean = F.transform(total, lambda x: x / F.lit(float(len(models))))
    return grouped.select("user_id", "split", mean.alias("probabilities")).withColumn(
        "prediction", argmax_label("probabilities", labels)
    )


def with_truth(scored: DataFrame, truth: DataFrame, labels=LABELS) -> DataFrame:
    """Attach the true label and derive prediction and the true label's rank."""
    return scored.join(truth, "user_id").select(
        "*",
        argmax_label("probabilities", labels).alias("prediction"),
        true_rank("probabilities", F.col("label"), labels).alias("true_rank"),
    )


def ndcg_by_model(evald: DataFrame, k: int = 5, model: str = "model_name") -> DataFrame:
    return evald.groupBy(model).agg(
        F.count(F.lit(1)).alias("users"), F.avg(ndcg_gain("true_rank", k)).alias(f"ndcg_at_{k}")
    )


def confusion(evald: DataFrame, model: str = "model_name") -> DataFrame:
    return evald.groupBy(model, "label", "prediction").agg(F.count(F.lit(1)).alias("count"))


def per_class_scores(evald: DataFrame, model: str = "model_name") -> DataFrame:
    """Support, predicted, precision, recall and F1 per (model, class seen as label or prediction)."""
    conf = confusion(evald, model)
    sides = conf.select(
        F.col(model),
        F.inline(
            F.array(
                F.struct(
                    F.col("label").alias("class"),
                    F.col("count").alias("support"),
                    F.lit(0).cast("long").alias("predicted"),
                    F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0).cast("long").alias("correct"),
                ),
                F.struct(
                    F.col("prediction").alias("class"),
                    F.lit(0).cast("long").alias("support"),
                    F.col("count").alias("predicted"),
                    F.lit(0).cast("long").alias("correct"),
                ),
            )
        ),
    )
    c = sides.groupBy(model, "class").agg(
        F.sum("support").cast("long").alias("support"),
        F.sum("predicted").cast("long").alias("predicted"),
        F.sum("correct").alias("_tp"),
    )
    p = F.when(F.col("predicted") > 0, F.col("_tp") / F.col("predicted")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("_tp") / F.col("support")).otherwise(0.0)
    c = c.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(0.0)
    return c.withColumn("f1", f1).select(model, "class", "support", "predicted", "precision", "recall", "f1")


def accuracy_f1(evald: DataFrame, model: str = "model_name") -> DataFrame:
    acc = evald.groupBy(model).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )
    f1 = per_class_scores(evald, model).groupBy(model).agg(F.avg("f1").alias("macro_f1"))
    return acc.join(f1, model)


def log_loss(evald: DataFrame, labels=LABELS, model: str = "model_name", eps: float = 1e-15) -> DataFrame:
    """Mean -ln(p_true) after normalising each vector to sum 1 and clipping p."""
    idx = F.array_position(label_array(labels), F.col("label")).cast("int")
    total = F.aggregate("probabilities", F.lit(0.0), lambda a, x: a + x)
    p = F.element_at("probabilities", idx) / total
    p = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return evald.groupBy(model).agg(F.count(F.lit(1)).alias("users"), F.avg(-F.log(p)).alias("log_loss"))


def leaderboard(metrics: DataFrame, score: str = "ndcg_at_5", model: str = "model") -> DataFrame:
    """Position 1 = highest score, ties by model name.  One row per model, so
    the ranking window is bounded by the number of models."""
    w = Window.orderBy(F.desc(score), F.col(model))
    return metrics.withColumn("position", F.row_number().over(w))


def describe(log: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Display rows per served ranking entry: rank, top-pick flag, display
    name, percent and percent of the row's top probability (1 decimal, half up)."""
    names_map = literal_map(dict(names))
    top = F.array_max(F.transform("predictions", lambda s: s["probability"]))
    ex = log.select("_id", top.alias("_top"), F.posexplode("predictions").alias("_pos", "_s"))
    p = F.col("_s.probability")
    return ex.select(
        "_id",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_s.country").alias("country"),
        F.coalesce(F.try_element_at(names_map, F.col("_s.country")), F.col("_s.country")).alias("display_name"),
        (F.col("_pos") == 0).alias("is_top_pick"),
        round_half_up(p * 100, 1).alias("percent"),
        F.when(F.col("_top") == 0, F.lit(0.0)).otherwise(round_half_up(p / F.col("_top") * 100, 1)).alias(
            "relative_percent"
        ),
    )
