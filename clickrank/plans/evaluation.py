"""Named jobs over stored model scores and the prediction log: top-k lists,
ensembles, hold-out metrics, leaderboards, champion submissions and
monitoring views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.columns import blank_to_null, kept_in_range, nan_to_null, ndcg_gain, strip_ws, true_rank
from clickrank.functions.vocab import DEVICES, DISPLAY_NAMES, GENDERS, LABELS, TARGET
from clickrank.operators import quality as Q
from clickrank.operators import ranking as R
from clickrank.operators.clean import canonical_choice
from clickrank.operators.drift import cumulative_drift, share_drift
from clickrank.plans.profiles import profile_cold_start_join
from clickrank.sources.tables import read_table


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model scores with identical repeated rows counted once."""
    return read_table(spark, data_dir, "model_scores").select(
        "user_id", "model_name", "split", "probabilities"
    ).distinct()


def holdout_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "train_users")
        .select(F.col("id").alias("user_id"), F.col(TARGET).alias("label"))
        .filter(F.col("label").isNotNull())
    )


def evaluated(spark: SparkSession, data_dir: str, with_ensemble: bool = False) -> DataFrame:
    """Hold-out scores joined to the true labels, with prediction and true rank.

    With ``with_ensemble`` the soft vote of the tree models is added as model
    ``ensemble``.
    """
    s = scores(spark, data_dir).filter(F.col("split") == "holdout")
    s = s.select("user_id", "model_name", "probabilities")
    if with_ensemble:
        ens = R.soft_vote(s.withColumn("split", F.lit("holdout"))).select(
            "user_id", F.lit("ensemble").alias("model_name"), "probabilities"
        )
        s = s.unionByName(ens)
    return R.with_truth(s, holdout_truth(spark, data_dir))


def top5_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most probable destinations per scored (model, user)."""
    return R.top_k_rows(scores(spark, data_dir), ["model_name", "user_id"], 5)


def soft_vote_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the three tree models' probabilities per user, and its argmax."""
    return R.soft_vote(scores(spark, data_dir))


def ndcg_at_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hold-out NDCG@5 of each model."""
    return R.ndcg_by_model(evaluated(spark, data_dir), 5)


def accuracy_macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out top-1 accuracy and unweighted macro F1 of each model."""
    return R.accuracy_f1(evaluated(spark, data_dir)).select("model_name", "users", "accuracy", "macro_f1")


def multiclass_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out mean negative log probability of the true destination per model."""
    return R.log_loss(evaluated(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out user counts per (model, true, predicted) destination."""
    return R.confusion(evaluated(spark, data_dir))


def per_class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per destination class and model on the hold-out."""
    return R.per_class_scores(evaluated(spark, data_dir))


def model_metrics(evald: DataFrame) -> DataFrame:
    """Accuracy, macro F1 and NDCG@5 per model, ranked by NDCG@5."""
    evald = evald.cache()
    acc = R.accuracy_f1(evald)
    nd = R.ndcg_by_model(evald, 5).drop("users")
    m = acc.join(nd, "model_name").select(
        F.col("model_name").alias("model"), "accuracy", "macro_f1", "ndcg_at_5"
    )
    return R.leaderboard(m)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored model and the soft-vote ensemble ranked by hold-out NDCG@5."""
    return model_metrics(evaluated(spark, data_dir, with_ensemble=True))


def cold_start_error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's hold-out accuracy and NDCG@5 for users with and without
    logged activity, beside ranking everyone by class frequency.

    The frequencies come from the labelled users that no model held out.
    """
    evald = evaluated(spark, data_dir).select("user_id", "model_name", "label", "prediction", "true_rank")
    held = scores(spark, data_dir).filter(F.col("split") == "holdout").select("user_id")
    fitted_on = holdout_truth(spark, data_dir).join(held, "user_id", "left_anti")
    counts = fitted_on.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # one vector of class counts in label order ranks like a model's probabilities
    by_label = F.map_from_entries(F.collect_list(F.struct("label", "n")))
    frequency = counts.agg(by_label.alias("m")).select(
        F.array(*[F.coalesce(F.try_element_at("m", F.lit(c)), F.lit(0)).cast("double") for c in LABELS]).alias("frequency")
    )
    active = read_table(spark, data_dir, "sessions").select(strip_ws("user_id").alias("_uid")).distinct()
    flagged = evald.join(active, strip_ws("user_id") == F.col("_uid"), "left").crossJoin(F.broadcast(frequency))
    return flagged.groupBy("model_name", F.col("_uid").isNotNull().cast("int").alias("has_session")).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.avg(ndcg_gain("true_rank", 5)).alias("ndcg_at_5"),
        F.avg(ndcg_gain(true_rank("frequency", F.col("label")), 5)).alias("baseline_ndcg_at_5"),
    )


def champion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the stored model with the best hold-out NDCG@5 (ties by name)."""
    board = R.leaderboard(
        R.ndcg_by_model(evaluated(spark, data_dir), 5).withColumnRenamed("model_name", "model")
    )
    return board.filter(F.col("position") == 1).select(F.col("model").alias("model_name"))


def champion_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five ranked destinations for every test user from the champion's stored
    scores, also written as a header CSV under the working folder."""
    from clickrank.session import work_path

    champ = F.broadcast(champion_model(spark, data_dir))
    test = scores(spark, data_dir).filter(F.col("split") == "test").join(champ, "model_name")
    ranked = R.top_k_rows(test, ["user_id"], 5).select(F.col("user_id").alias("id"), "rank", "country")
    write_submission(ranked, work_path(spark, "champion-submission"))
    return ranked


def write_submission(ranked: DataFrame, path: str) -> None:
    """Header CSV of (id, country), sorted by id then rank.

    Range partitioning on id keeps the sort distributed; each output file
    holds a contiguous id range, in order.
    """
    (
        ranked.repartitionByRange("id")
        .sortWithinPartitions("id", "rank")
        .select("id", "country")
        .write.option("header", True)
        .csv(path)
    )


def ranking_preview(
    spark: SparkSession,
    data_dir: str,
    model: str = "boost_d6",
    ids: Sequence[str] | None = None,
    n: int = 5,
) -> DataFrame:
    """Ranked destination lists of chosen users for one model.

    Without ``ids``, the ``n`` smallest scored user ids of the model are shown.
    """
    s = scores(spark, data_dir).filter(F.col("model_name") == model)
    if ids is not None:
        s = s.filter(F.col("user_id").isin(list(ids)))
    else:
        chosen = s.select("user_id").distinct().orderBy("user_id").limit(n)
        s = s.join(F.broadcast(chosen), "user_id")
    return s.select("user_id", R.top_k_array("probabilities", 5, with_rank=True).alias("top5"))


def recent_prediction_history(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n newest served predictions without client address and agent."""
    log = read_table(spark, data_dir, "prediction_log")
    return log.orderBy(F.desc("createdAt"), F.desc("_id")).limit(n).drop("ip_address", "user_agent")


def describe_ranking(
    spark: SparkSession, data_dir: str, names: Mapping[str, str] = DISPLAY_NAMES
) -> DataFrame:
    """Display rows for every served ranking entry."""
    return R.describe(read_table(spark, data_dir, "prediction_log"), names)


def request_gender_device_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions per canonical gender and device, with shares."""
    log = read_table(spark, data_dir, "prediction_log")
    mix = log.select(
        canonical_choice(F.col("input.gender"), GENDERS, "-unknown-").alias("gender"),
        canonical_choice(F.col("input.device_type"), DEVICES, "-unknown-").alias("device"),
    ).groupBy("gender", "device").agg(F.count(F.lit(1)).alias("count"))
    total = F.broadcast(log.agg(F.count(F.lit(1)).alias("_t")))
    return mix.crossJoin(total).select("gender", "device", "count", (F.col("count") / F.col("_t")).alias("share"))


def predicted_country_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each destination was served first, with its share."""
    return Q.class_distribution(read_table(spark, data_dir, "prediction_log"), "top1_country")


def _model_inputs(gender: str, signup_method: str, device: str) -> tuple[Column, Column]:
    """The serving model's inputs as (input, value) structs: texts without case or outer spaces, and numbers."""

    def cell(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("input"), value.alias("value"))

    texts = {"gender": gender, "signup_method": signup_method, "device_type": device}
    known = [cell(name, F.lower(F.coalesce(blank_to_null(c), F.lit("-unknown-")))) for name, c in texts.items()]
    numbers = [cell("age", kept_in_range(F.col("age").cast("double"), 15, 90))]
    numbers += [cell(c, nan_to_null(F.col(c).cast("double"))) for c in ("total_actions", "total_time")]
    return F.array(*known), F.array(*numbers)


def served_population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly comparison of served requests with the labelled users that the
    serving model learns from, for each of its six inputs.

    ``drift`` is 0 for equal distributions and at most 1; it is null if one side
    has no values.
    """
    served = read_table(spark, data_dir, "prediction_log").select(F.date_format("createdAt", "yyyy-MM").alias("month"), "input.*")
    users = read_table(spark, data_dir, "train_users").filter(F.col(TARGET).isNotNull())
    trained = users.join(profile_cold_start_join(spark, data_dir), "id")
    drifts, ours, theirs = [], [], []
    for measure, served_cells, trained_cells in zip(
        (share_drift, cumulative_drift),
        _model_inputs("gender", "signup_method", "device_type"),
        _model_inputs("gender", "signup_method", "first_device_type"),
    ):
        rows, base = served.select("month", F.inline(served_cells)), trained.select(F.inline(trained_cells))
        drifts.append(measure(rows, base, "month"))
        ours.append(rows.groupBy("month", "input").agg(F.count("value").alias("served")))
        theirs.append(base.groupBy("input").agg(F.count("value").alias("trained")))
    months, population = ours[0].unionByName(ours[1]), theirs[0].unionByName(theirs[1])
    found = months.join(population, "input", "left").join(drifts[0].unionByName(drifts[1]), ["month", "input"], "left")
    trained_rows = F.coalesce("trained", F.lit(0)).cast("long")
    return found.select("month", "input", "served", trained_rows.alias("trained"), F.when(trained_rows > 0, F.col("drift")).alias("drift"))
