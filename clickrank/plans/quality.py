"""Named data-quality jobs over the user tables and the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.columns import strip_ws
from clickrank.functions.vocab import LEAKAGE_COLUMNS, TARGET
from clickrank.operators import quality as Q
from clickrank.sources.tables import read_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of every column that has nulls, per table."""
    tables = {t: read_table(spark, data_dir, t) for t in ("train_users", "test_users", "sessions")}
    return Q.null_profile(tables)


def user_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user table: rows, distinct trimmed ids, excess and the
    overlap between tables.  Raises when a table fails the check."""
    tables = {
        t: read_table(spark, data_dir, t).select(strip_ws("id").alias("id"))
        for t in ("train_users", "test_users")
    }
    report = Q.key_report(tables, "id").cache()
    failed = [r["table"] for r in report.filter(~F.col("passed")).select("table").collect()]
    if failed:
        raise ValueError(f"user key check failed for {failed}")
    return report


def leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether leakage columns survive in the training users and whether the
    target is present as text (schema checks)."""
    users = read_table(spark, data_dir, "train_users")
    rows = Q.leakage_checks(users, LEAKAGE_COLUMNS, TARGET)
    return spark.createDataFrame(rows, "check string, passed boolean")


def user_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the numeric user columns."""
    users = read_table(spark, data_dir, "train_users")
    return Q.numeric_summary(users, ["timestamp_first_active", "age", "signup_flow"])


def users_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the training users: size, target and leakage columns."""
    users = read_table(spark, data_dir, "train_users")
    return Q.dataset_summary(spark, users, TARGET, LEAKAGE_COLUMNS)
