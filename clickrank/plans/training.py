"""Training jobs: the four multiclass models, their hold-out scores, the
research leaderboard with its ensemble and champion, the top-5 submission,
stratified cross-validation and feature importance.

Model inputs are the research feature table (user attributes, calendar and
age features, the 16-column activity profile, cold-start flag and codes)
for the labelled training users.  The assembled training frame is
checkpointed into ``spark.checkpoint.dir`` before fitting, which cuts the
feature lineage and lets iterative fits survive the loss of executors.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clickrank.functions.columns import kept_in_range, ndcg_gain, strict_date, strip_ws, true_rank
from clickrank.functions.vocab import BOOKING_DETAILS, LABEL_CODE_COLUMNS, LABELS, REVIEW_ACTIONS, SEARCH_ACTIONS, TARGET
from clickrank.operators import models as M
from clickrank.operators import profile as P
from clickrank.operators import ranking as R
from clickrank.operators import sampling as S
from clickrank.operators import users as U
from clickrank.operators.encode import OneHotEncoder, StandardScaler, apply_codes, vocabulary
from clickrank.operators.quality import class_distribution
from clickrank.plans.features import feature_table_build, feature_table_r, feature_table_t, model_feature_columns
from clickrank.session import checkpoint_root, work_path
from clickrank.sources.tables import read_table, stored


# Features whose numbers are codes of categories, not sizes.
CODE_COLUMNS = [*LABEL_CODE_COLUMNS, "most_common_action", "most_common_device", "most_common_type", "age_bucket"]


@dataclass
class ModelData:
    """Assembled, checkpointed model inputs."""

    rows: DataFrame  # id, split or fold, label, weight, raw feature columns, features
    feature_cols: list[str]


def _prepare(table: DataFrame, cols: list[str]) -> DataFrame:
    labelled = M.with_label_index(table, TARGET)
    return M.assemble(labelled, cols)


def holdout_data(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42) -> ModelData:
    """Labelled training users with a stratified train / holdout split and
    balanced class weights computed on the training part."""
    checkpoint_root(spark)
    table = feature_table_r(spark, data_dir).filter(F.col("split") == "train").drop("split")
    cols = model_feature_columns(table)
    split = S.stratified_split(table.select("id", TARGET), TARGET, "id", fraction, seed).select("id", "split")
    data = table.join(split, "id")
    weights = S.class_weights(data.filter(F.col("split") == "train"), TARGET).select(TARGET, "weight")
    data = data.join(F.broadcast(weights), TARGET, "left").fillna({"weight": 1.0})
    rows = _prepare(data, cols).checkpoint(eager=True)
    return ModelData(rows, cols)


def _linear_inputs(train: DataFrame, other: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Features for a linear model: codes as one indicator per training value, and
    numbers on a log scale, standardised with the training part's means and
    population deviations."""
    codes = [c for c in cols if c in CODE_COLUMNS]
    numbers = [c for c in cols if c not in codes]
    logs = {c: F.signum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))) * F.log1p(F.abs(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))) for c in numbers}
    train, other = train.drop("features").withColumns(logs), other.drop("features").withColumns(logs)
    scaler, indicators = StandardScaler(numbers, suffix="").fit(train), OneHotEncoder(codes).fit(train)
    join = VectorAssembler(inputCols=["numbers", "indicators"], outputCol="features")
    t, o = (join.transform(indicators.vectors(M.assemble(scaler.transform(part), numbers, "numbers"), "indicators")) for part in (train, other))
    return t, o


def fit_named(name: str, train: DataFrame, cols: list[str], rounds: int | None = None) -> M.FittedModel:
    """Fit one of the four named models with its preset settings."""
    if name == "boost_d6":
        s = M.BOOST_D6 if rounds is None else M.BoostSettings(**{**M.BOOST_D6.__dict__, "rounds": rounds})
        return M.fit_boosted(train, s, weight_col="weight")
    if name == "boost_d7":
        s = M.BOOST_D7 if rounds is None else M.BoostSettings(**{**M.BOOST_D7.__dict__, "rounds": rounds})
        return M.fit_boosted(train, s, weight_col="weight")
    if name == "forest":
        s = M.ForestSettings() if rounds is None else M.ForestSettings(trees=rounds)
        return M.fit_forest(train, s, weight_col="weight")
    if name == "logistic":
        return M.fit_logistic(train, M.LogisticSettings(), weight_col="weight")
    raise ValueError(name)


def holdout_scores(data: ModelData, name: str, rounds: int | None = None) -> tuple[DataFrame, M.FittedModel]:
    """Fit ``name`` on the training part; probabilities for the hold-out users."""
    train = data.rows.filter(F.col("split") == "train")
    hold = data.rows.filter(F.col("split") == "holdout")
    if name == "logistic":
        train, hold = _linear_inputs(train, hold, data.feature_cols)
    fitted = fit_named(name, train, data.feature_cols, rounds)
    scored = M.class_probabilities(fitted, hold.select("id", "features", TARGET))
    return scored.select("id", TARGET, "probabilities", "prediction"), fitted


def _holdout_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        scored, _ = holdout_scores(holdout_data(spark, data_dir), name)
        return scored.select("id", "probabilities", "prediction")

    return job


def train_boosted_deep6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out class probabilities of the depth-6 boosted model (300 rounds, rate 0.1)."""
    return _holdout_job("boost_d6")(spark, data_dir)


def train_boosted_deep7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out class probabilities of the depth-7 boosted model (300 rounds,
    rate 0.08, 20 rows per leaf, balanced weights)."""
    return _holdout_job("boost_d7")(spark, data_dir)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out class probabilities of the balanced 300-tree random forest."""
    return _holdout_job("forest")(spark, data_dir)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out class probabilities of the balanced multinomial logistic model."""
    return _holdout_job("logistic")(spark, data_dir)


def _evaluate(scored: DataFrame, model: str) -> DataFrame:
    from clickrank.functions.columns import argmax_label, true_rank

    return scored.select(
        F.lit(model).alias("model_name"),
        F.col("id").alias("user_id"),
        F.col(TARGET).alias("label"),
        "probabilities",
        argmax_label("probabilities").alias("prediction"),
        true_rank("probabilities", F.col(TARGET)).alias("true_rank"),
    )


def leaderboard_from_scores(scored: dict[str, DataFrame], seconds: dict[str, float]) -> list[dict]:
    """Accuracy, macro F1 and NDCG@5 per model; small enough to return as rows."""
    from clickrank.plans.evaluation import model_metrics

    evald = None
    for name, df in scored.items():
        e = _evaluate(df, name)
        evald = e if evald is None else evald.unionByName(e)
    board = model_metrics(evald).collect()
    return [
        {
            "model": r["model"],
            "accuracy": r["accuracy"],
            "macro_f1": r["macro_f1"],
            "ndcg_at_5": r["ndcg_at_5"],
            "fit_seconds": float(seconds[r["model"]]),
            "position": r["position"],
        }
        for r in board
    ]


def soft_vote_frames(scored: dict[str, DataFrame], models=R.TREE_MODELS) -> DataFrame:
    """Unweighted mean of the given models' hold-out vectors, joined on id."""
    base = None
    for m in models:
        part = scored[m].select("id", TARGET, F.col("probabilities").alias(f"_p_{m}"))
        base = part if base is None else base.join(part.drop(TARGET), "id")
    total = F.col(f"_p_{models[0]}")
    for m in models[1:]:
        total = F.zip_with(total, F.col(f"_p_{m}"), lambda a, b: a + b)
    probs = F.transform(total, lambda x: x / F.lit(float(len(models))))
    from clickrank.functions.columns import argmax_label

    return base.select("id", TARGET, probs.alias("probabilities")).withColumn(
        "prediction", argmax_label("probabilities")
    )


def research_leaderboard(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Four models and their soft-vote ensemble on a stratified hold-out,
    ranked by NDCG@5.  The champion then scores the test users without
    refitting; its ranked lists are written under the checkpoint folder."""
    data = holdout_data(spark, data_dir)
    names = ["boost_d6", "boost_d7", "forest", "logistic"]
    # each fit runs many short jobs, one after the other: side by side they fill each other's gaps
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        found = dict(zip(names, pool.map(lambda name: holdout_scores(data, name, rounds), names)))
    scored = {name: s.cache() for name, (s, _) in found.items()}
    fitted = {name: f for name, (_, f) in found.items()}
    seconds = {name: f.fit_seconds for name, f in fitted.items()}
    scored["ensemble"] = soft_vote_frames(scored)
    seconds["ensemble"] = sum(seconds[m] for m in R.TREE_MODELS)
    board = leaderboard_from_scores(scored, seconds)
    champion = min(board, key=lambda r: r["position"])["model"]
    score_test_users(spark, data_dir, data, fitted, champion)
    schema = "model string, accuracy double, macro_f1 double, ndcg_at_5 double, fit_seconds double, position int"
    return spark.createDataFrame([tuple(r.values()) for r in board], schema)


def score_test_users(spark, data_dir, data: ModelData, fitted: dict, champion: str) -> str:
    """Rank every test user with the already-fitted champion and write the lists."""
    from clickrank.plans.evaluation import write_submission

    test = feature_table_r(spark, data_dir).filter(F.col("split") == "test").drop("split")
    test = M.assemble(test, data.feature_cols)
    members = R.TREE_MODELS if champion == "ensemble" else [champion]
    scored = {}
    for m in members:
        frame = test
        if m == "logistic":
            train = data.rows.filter(F.col("split") == "train")
            _, frame = _linear_inputs(train, test.withColumn("weight", F.lit(1.0)), data.feature_cols)
        scored[m] = M.class_probabilities(fitted[m], frame.select("id", "features").withColumn(TARGET, F.lit(None).cast("string")))
    final = soft_vote_frames(scored, members) if champion == "ensemble" else scored[champion]
    ranked = R.top_k_rows(final.withColumnRenamed("id", "user_id"), ["user_id"], 5).withColumnRenamed("user_id", "id")
    path = work_path(spark, f"champion-{champion}-submission")
    write_submission(ranked, path)
    return path


def top5_submission(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """One boosted model fitted on every labelled training user (top-5 recipe
    features), five ranked destinations per test user, written as a header
    CSV sorted by id then rank.  Returns the ranked rows."""
    from clickrank.plans.evaluation import write_submission

    checkpoint_root(spark)
    table = feature_table_t(spark, data_dir)
    cols = model_feature_columns(table.drop("split"))
    train = _prepare(table.filter(F.col("split") == "train").filter(F.col(TARGET).isNotNull()), cols)
    train = train.withColumn("weight", F.lit(1.0)).checkpoint(eager=True)
    settings = M.BOOST_D6 if rounds is None else M.BoostSettings(**{**M.BOOST_D6.__dict__, "rounds": rounds})
    fitted = M.fit_boosted(train, settings)
    test = M.assemble(table.filter(F.col("split") == "test"), cols).select("id", "features")
    scored = M.class_probabilities(fitted, test)
    ranked = R.top_k_rows(scored.withColumnRenamed("id", "user_id"), ["user_id"], 5).select(
        F.col("user_id").alias("id"), "rank", "country"
    )
    ranked = ranked.checkpoint(eager=True)  # scored once for the file and the result
    write_submission(ranked, work_path(spark, "top5-submission"))
    return ranked


def train_from_feature_table(spark: SparkSession, data_dir: str, rounds: int | None = None) -> DataFrame:
    """Both boosted models trained on the written feature table with oversampled
    classes, and their hold-out metrics.

    Only the training part gets synthetic rows.  Its class counts and shares
    before that are written under the working folder, and the shares are put
    back into the models' probabilities.
    """
    checkpoint_root(spark)
    table = feature_table_build(spark, data_dir).filter(F.col(TARGET).isNotNull())
    cols = [f.name for f in table.schema.fields if isinstance(f.dataType, NumericType)]
    split = S.stratified_split(table.select("id", TARGET), TARGET, "id", 0.2, 42).select("id", "split")
    data = table.select("id", TARGET, *cols).join(split, "id").checkpoint()
    train, hold = (data.filter(F.col("split") == part).drop("split") for part in ("train", "holdout"))
    class_distribution(train, TARGET).write.parquet(work_path(spark, "training-classes"))
    shares = M.class_shares(M.with_label_index(train, TARGET))
    balanced = _prepare(S.smote(train, TARGET, "id", cols), cols).select("label", "features").checkpoint()
    held = M.assemble(hold, cols).select("id", "features", TARGET)

    def fit(settings: M.BoostSettings) -> M.FittedModel:
        fitted = M.fit_boosted(balanced, replace(settings, rounds=rounds or settings.rounds))
        fitted.prior = shares
        return fitted

    presets = {"boost_d6": M.BOOST_D6, "boost_d7": M.BOOST_D7}
    with ThreadPoolExecutor(max_workers=len(presets)) as pool:
        fits = dict(zip(presets, pool.map(fit, presets.values())))
    scored = {name: M.class_probabilities(fitted, held) for name, fitted in fits.items()}
    board = leaderboard_from_scores(scored, {name: fitted.fit_seconds for name, fitted in fits.items()})
    n = hold.count()
    rows = [(r["model"], r["accuracy"], r["macro_f1"], r["ndcg_at_5"], r["fit_seconds"], n) for r in board]
    schema = "model string, accuracy double, macro_f1 double, ndcg_at_5 double, fit_seconds double, holdout_rows bigint"
    return spark.createDataFrame(rows, schema)


def cross_validated_ndcg(
    spark: SparkSession, data_dir: str, k: int = 5, rounds: int | None = None
) -> DataFrame:
    """Five-fold stratified cross-validation of the two boosted models: mean
    and population deviation of NDCG@5 over the folds.

    Boosting runs many short jobs one after the other, and most of their time
    is scheduling, so all folds of both models share their jobs."""
    checkpoint_root(spark)
    table = feature_table_r(spark, data_dir).filter(F.col("split") == "train").drop("split")
    cols = model_feature_columns(table)
    folds = S.stratified_folds(table.select("id", TARGET), TARGET, "id", k, 42).select("id", "fold")
    rows = _prepare(table.join(folds, "id"), cols).select("fold", "label", "features", TARGET).checkpoint(eager=True)

    # fold models use plain rounds, depth, rate and leaf size, no weights
    plain = {
        name: replace(base, rounds=rounds or base.rounds, row_sample=1.0, col_sample=1.0, balanced=False)
        for name, base in (("boost_d6", M.BOOST_D6), ("boost_d7", M.BOOST_D7))
    }
    tasks = [(name, fold) for name in plain for fold in range(k)]
    fits = M.fit_boosted_together(rows, [(plain[name], F.when(F.col("fold") != fold, F.col("label"))) for name, fold in tasks])
    gain = ndcg_gain(true_rank("probabilities", F.col(TARGET)), 5)
    held = [
        M.class_probabilities(fitted, rows.filter(F.col("fold") == fold)).select(F.lit(name).alias("model"), "fold", gain.alias("gain"))
        for (name, fold), fitted in zip(tasks, fits)
    ]
    per_fold = reduce(DataFrame.unionByName, held).groupBy("model", "fold").agg(F.avg("gain").alias("ndcg"))
    return per_fold.groupBy("model").agg(
        F.avg("ndcg").alias("ndcg_mean"), F.stddev_pop("ndcg").alias("ndcg_std")
    )


def _signup_day_inputs(users: DataFrame, events: DataFrame) -> tuple[DataFrame, list[str]]:
    """What is known of each user at the end of the day they signed up on: their
    attributes, and numbers on that day's events.

    Position in time (year, days since signup) is left out, since a model is
    asked about a month later than all it has seen.
    """
    day = U.account_date()
    keyed = users.select(strip_ws("id").alias("user_id"), day.alias("_day")).filter(F.col("_day").isNotNull())
    first_day = events.join(keyed, "user_id").filter(F.to_date("timestamp") == F.col("_day"))
    numbers = first_day.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.coalesce(F.sum("secs_elapsed"), F.lit(0.0)).alias("seconds"),
        F.count_if(F.col("action").isin(SEARCH_ACTIONS)).alias("searches"),
        F.count_if(F.col("action").isin(REVIEW_ACTIONS)).alias("reviews"),
        F.count_if(F.col("action_detail").isin(BOOKING_DETAILS)).alias("intents"),
    )
    codes = apply_codes(users, stored(vocabulary(users, LABEL_CODE_COLUMNS), "vocabulary"), LABEL_CODE_COLUMNS)
    age = kept_in_range("age", 15, 90)
    own = codes.select(
        "id", TARGET, "date_first_booking", day.alias("signed_up"), *LABEL_CODE_COLUMNS, "signup_flow",
        F.coalesce(age, F.lit(-1.0)).alias("age"),
        F.weekday(day).alias("weekday"),
        F.datediff(day, U.packed_date("timestamp_first_active")).alias("days_to_signup"),
        strip_ws("id").alias("user_id"),
    )
    cols = [*LABEL_CODE_COLUMNS, "signup_flow", "age", "weekday", "days_to_signup", *numbers.columns[1:]]
    return M.assemble(own.join(numbers, "user_id", "left").drop("user_id"), cols), cols


def monthly_retraining_backtest(spark: SparkSession, data_dir: str, year: int = 2014, rounds: int | None = None) -> DataFrame:
    """How well a model fitted anew at the start of every month of ``year`` ranks
    destinations for the users who sign up in that month, beside ranking them by
    class frequency.

    A fit sees the users who signed up before the month.  Those who booked only
    later still count as users without a booking, and the events used are those
    of their signup day, so nothing that happened from the month's first day on
    enters it.  Boosting runs many short jobs, so the fits of all months share them.
    """
    checkpoint_root(spark)
    users = read_table(spark, data_dir, "train_users").filter(F.col(TARGET).isNotNull() & U.account_date().isNotNull())
    events = P.prepare_events(read_table(spark, data_dir, "sessions"), drop_null_user=True, drop_empty_user=True)
    inputs = M.with_label_index(_signup_day_inputs(users, events)[0], TARGET)
    rows = inputs.select("id", TARGET, "label", "signed_up", "date_first_booking", "features").checkpoint()
    month = F.trunc("signed_up", "month")
    # at most twelve months
    months = sorted(r[0] for r in rows.filter(F.year("signed_up") == year).select(month).distinct().collect())
    settings = replace(M.BOOST_D6, rounds=rounds or M.BOOST_D6.rounds)

    def known_label(start) -> Column:
        """Class index of a user as it was known at ``start``; null for those who signed up later."""
        booked_later = F.coalesce(strict_date("date_first_booking") >= F.lit(start), F.lit(False))
        return F.when(F.col("signed_up") < F.lit(start), F.when(booked_later, F.lit(float(LABELS.index("NDF")))).otherwise(F.col("label")))

    # before the first signup there is nothing to learn from, and such a model finds all classes alike
    fits = M.fit_boosted_together(rows, [(settings, known_label(start)) for start in months]) if months else []

    def backtest(start, fitted: M.FittedModel) -> tuple:
        train = rows.select(known_label(start).alias("label")).filter(F.col("label").isNotNull())
        fitted_on, shares = train.count(), F.array(*map(F.lit, M.class_shares(train)))
        scored = M.class_probabilities(fitted, rows.filter(month == F.lit(start)).select("features", TARGET))
        gains = [F.avg(ndcg_gain(true_rank(p, F.col(TARGET)), 5)) for p in ("probabilities", shares)]
        ranked, ndcg, baseline = scored.agg(F.count(F.lit(1)), *gains).first()
        return f"{start:%Y-%m}", fitted_on, ranked, ndcg, baseline

    with ThreadPoolExecutor(max_workers=12) as pool:
        found = list(pool.map(backtest, months, fits))
    return spark.createDataFrame(found, "month string, fitted_on bigint, ranked bigint, ndcg_at_5 double, baseline_ndcg_at_5 double")


def feature_importance_top20(spark: SparkSession, data_dir: str, rounds: int | None = None, n: int = 20) -> DataFrame:
    """The n features with the largest share of split gain in the depth-6
    boosted model fitted on the 80% training split."""
    data = holdout_data(spark, data_dir)
    train = data.rows.filter(F.col("split") == "train")
    fitted = fit_named("boost_d6", train, data.feature_cols, rounds)
    pairs = M.gain_importances(fitted, data.feature_cols)
    imp = spark.createDataFrame(pairs, "feature string, importance double")
    return R.leaderboard(imp, score="importance", model="feature").filter(F.col("position") <= n)


def class_prior_ndcg(train: DataFrame, holdout: DataFrame, label: str = TARGET) -> float:
    """NDCG@5 of ranking every hold-out user by training class frequency."""
    from clickrank.functions.columns import ndcg_gain

    dist = train.groupBy(label).count().collect()
    order = [r[label] for r in sorted(dist, key=lambda r: (-r["count"], r[label]))]
    ranks = {lab: i + 1 for i, lab in enumerate(order)}
    mapping = F.create_map(*[x for lab, r in ranks.items() for x in (F.lit(lab), F.lit(r))])
    return holdout.agg(F.avg(ndcg_gain(F.coalesce(F.try_element_at(mapping, F.col(label)), F.lit(99)), 5))).first()[0]


__all__ = [
    "LABELS",
    "class_prior_ndcg",
    "cross_validated_ndcg",
    "feature_importance_top20",
    "holdout_data",
    "monthly_retraining_backtest",
    "research_leaderboard",
    "top5_submission",
    "train_from_feature_table",
    "train_boosted_deep6",
    "train_boosted_deep7",
    "train_logistic",
    "train_random_forest",
]
