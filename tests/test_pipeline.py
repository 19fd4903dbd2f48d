"""The modular feature pipeline, its saved state, and the table readers and writers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.operators.profile import share_within_key
from clickrank.plans.encoding import frequency_encoding
from clickrank.sources.tables import read_events_csv, read_features, write_features


def test_csv_round_trip_and_file_order(spark, tmp_path):
    # made-up click rows for the test
    rows = [("u1", "view", 1.0), ("u2", "nan", None), ("u1", "NULL", 3.0)]
    df = spark.createDataFrame(rows, "user_id string, action string, secs_elapsed double")
    df.coalesce(1).write.option("header", True).csv(str(tmp_path / "events"))
    schema = T.StructType(
        [T.StructField("user_id", T.StringType()), T.StructField("action", T.StringType()),
         T.StructField("secs_elapsed", T.DoubleType())]
    )
    back = read_events_csv(spark, str(tmp_path / "events"), schema).orderBy("seq").collect()
    assert [r["user_id"] for r in back] == ["u1", "u2", "u1"]
    assert [r["action"] for r in back] == ["view", None, None]
    write_features(df.withColumnRenamed("user_id", "id"), str(tmp_path / "f"), fmt="csv")
    assert read_features(spark, str(tmp_path / "f"), fmt="csv").count() == 3
    with pytest.raises(ValueError):
        read_features(spark, str(tmp_path / "f"), fmt="csv", label="country_destination")


def test_shares_sum_to_one(spark, sf_dir):
    events = spark.read.parquet(f"{sf_dir}/sessions.parquet").filter(F.col("user_id").isNotNull())
    sums = share_within_key(events, "action").groupBy("user_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums)


@pytest.mark.parametrize("job", [frequency_encoding])
def test_the_click_log_is_profiled_once(spark, small_dir, job):
    """Fitting and encoding share one stored profile, so the result does not go back to the log."""
    read = job(spark, small_dir).inputFiles()
    assert read and not any("sessions.parquet" in path for path in read)
