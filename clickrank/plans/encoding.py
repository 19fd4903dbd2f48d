"""Named encoding and sampling jobs over the user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.vocab import LABEL_CODE_COLUMNS, ORDINAL_COLUMNS, TARGET
from clickrank.operators import sampling as S
from clickrank.operators.encode import (
    FrequencyEncoder,
    OneHotEncoder,
    OrdinalEncoder,
    StandardScaler,
    vocabulary,
    apply_codes,
)
from clickrank.operators.users import fill_user_categories
from clickrank.plans.serving import serving_inputs
from clickrank.session import work_path
from clickrank.sources.tables import read_table, stored


def _ordinal_ready(df: DataFrame) -> DataFrame:
    cats = [c for c in ORDINAL_COLUMNS if c != "signup_flow"]
    df = fill_user_categories(df, cats, "Unknown", ("-unknown-",))
    return df.withColumn("signup_flow", F.col("signup_flow").cast("string"))


def ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users coded with vocabularies fitted on training users (-1 for unseen).

    The fitted vocabularies are saved and read back before use, so the
    transform runs on exactly what a later job would load.
    """
    train = _ordinal_ready(read_table(spark, data_dir, "train_users"))
    test = _ordinal_ready(read_table(spark, data_dir, "test_users"))
    path = work_path(spark, "ordinal-state")
    OrdinalEncoder(ORDINAL_COLUMNS).fit(train).save(path)
    enc = OrdinalEncoder.load(spark, path)
    return enc.transform(test).select("id", *ORDINAL_COLUMNS)


def _label_code_ready(df: DataFrame) -> DataFrame:
    df = df.withColumn("gender", F.coalesce("gender", F.lit("-unknown-")))
    df = df.withColumn("first_affiliate_tracked", F.coalesce("first_affiliate_tracked", F.lit("untracked")))
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("nan")) for c in LABEL_CODE_COLUMNS})


def label_encoding_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes for nine user columns with vocabularies fitted on training and
    test users together (top-5 preset)."""
    cols = ["id", *LABEL_CODE_COLUMNS]
    both = (
        read_table(spark, data_dir, "train_users").select(*cols).withColumn("split", F.lit("train"))
        .unionByName(read_table(spark, data_dir, "test_users").select(*cols).withColumn("split", F.lit("test")))
    )
    both = _label_code_ready(both)
    coded = apply_codes(both, stored(vocabulary(both, LABEL_CODE_COLUMNS), "vocabulary"), LABEL_CODE_COLUMNS)
    return coded.select("id", "split", *LABEL_CODE_COLUMNS)


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top, first and last action and main device of every user, encoded by
    the share of training users having that value (users without events have
    the value ``None``); unseen values give 0."""
    from clickrank.plans.features import profile_p_for_users

    cols = ["top_action", "first_action", "last_action", "most_used_device"]
    # fitted on and encoded: computed once
    prof = stored(profile_p_for_users(spark, data_dir).select("id", "split", *cols), "profile")
    enc = FrequencyEncoder(cols, replace=False).fit(prof.filter(F.col("split") == "train"))
    return enc.transform(prof).select("id", "split", *[f"{c}_freq" for c in cols])


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, action count and total seconds of each training user, standardised
    with the population standard deviation."""
    inputs = serving_inputs(spark, data_dir).select("id", "age", "total_actions", "total_time")
    cols = ["age", "total_actions", "total_time"]
    scaled = StandardScaler(cols).fit(inputs).transform(inputs)
    return scaled.select("id", *[f"{c}_scaled" for c in cols])


def serving_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving model inputs per training user: three standardised numbers
    followed by one-hot gender, signup method and device indicators, as one
    ``features`` array, with the label."""
    inputs = serving_inputs(spark, data_dir)
    nums = ["age", "total_actions", "total_time"]
    cats = ["gender", "signup_method", "first_device_type"]
    scaler = StandardScaler(nums).fit(inputs)
    onehot = OneHotEncoder(cats).fit(inputs)
    scaled = scaler.transform(inputs)
    feats = [F.col(f"{c}_scaled") for c in nums] + onehot.indicator_columns()
    return scaled.select("id", F.array(*feats).alias("features"), TARGET)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced per-class weights of the training destinations."""
    return S.class_weights(read_table(spark, data_dir, "train_users"), TARGET)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 20% hold-out of labelled training users keeping class shares."""
    users = read_table(spark, data_dir, "train_users").select("id", TARGET)
    return S.stratified_split(users, TARGET, "id", 0.2, 42).select("id", TARGET, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds of the labelled training users."""
    users = read_table(spark, data_dir, "train_users").select("id", TARGET)
    return S.stratified_folds(users, TARGET, "id", 5, 42).select("id", TARGET, "fold")


SMOTE_FEATURES = ["age", "total_actions", "total_time"]


def _smote_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving_inputs(spark, data_dir).select("id", TARGET, *SMOTE_FEATURES).filter(
        F.col(TARGET).isNotNull()
    )


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled training user plus synthetic users, so each destination
    class reaches the largest class size; synthetic rows interpolate between a
    user and one of its five exact nearest same-class neighbours."""
    out = S.smote(_smote_inputs(spark, data_dir), TARGET, "id", SMOTE_FEATURES, k=5, seed=42)
    return out.select("id", "source_id", TARGET, *SMOTE_FEATURES, "synthetic")


def smote_balance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE with approximate neighbours: each user's neighbours are taken from
    a bounded window of users close along the widest feature, so the cost per
    user does not grow with the class size."""
    out = S.smote(_smote_inputs(spark, data_dir), TARGET, "id", SMOTE_FEATURES, k=5, seed=42, exact=False)
    return out.select("id", "source_id", TARGET, *SMOTE_FEATURES, "synthetic")


def balance_if_skewed(spark: SparkSession, data_dir: str, ratio: float = 10.0) -> DataFrame:
    """SMOTE the training users only when the largest destination class is
    more than ``ratio`` times the smallest; otherwise pass them through."""
    out = S.balance_if_skewed(_smote_inputs(spark, data_dir), TARGET, "id", SMOTE_FEATURES, ratio)
    return out.select("id", "source_id", TARGET, *SMOTE_FEATURES, "synthetic")
