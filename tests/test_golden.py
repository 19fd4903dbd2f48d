"""Hand-worked cases for ties, boundaries and nulls, on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from clickrank.functions.columns import ndcg_gain, right_closed_bucket
from clickrank.functions.vocab import AGE_EDGES_T
from clickrank.operators import ranking as R
from clickrank.operators import sampling as S
from clickrank.operators import users as U
from clickrank.operators.encode import FrequencyEncoder, OrdinalEncoder, StandardScaler

EVENT_SCHEMA = (
    "user_id string, action string, action_type string, action_detail string, device_type string, "
    "secs_elapsed double, timestamp timestamp_ntz, seq bigint"
)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_calendar_parts(spark):
    df = spark.createDataFrame(
        [("2014-06-30", 20140628231500), ("2013-02-30", 20140101000000), (None, 20140101000000)],
        "d string, tfa bigint",
    )
    d = U.account_date("d")
    out = df.select(
        *U.date_part_columns(d, "dac", (2012, 1, 1, 0, 1)),
        *U.packed_time_columns("tfa"),
        F.datediff(d, U.packed_date("tfa")).alias("gap"),
        U.days_since(d).alias("days"),
    ).collect()
    assert tuple(out[0])[:5] == (2014, 6, 30, 0, 2)
    assert tuple(out[0])[5:9] == (2014, 6, 28, 23) and out[0]["gap"] == 2
    assert tuple(out[1])[:5] == (2012, 1, 1, 0, 1)
    assert out[0]["days"] == 0 and out[2]["days"] == 0


def test_days_since_floor(spark):
    df = spark.createDataFrame([("2014-06-29",), ("2014-07-01",), (None,)], "d string")
    assert [r[0] for r in df.select(U.days_since(U.account_date("d"))).collect()] == [1, 0, 0]


def test_right_closed_bands_and_activity_flag(spark):
    df = spark.createDataFrame([(24.0,), (24.5,), (34.0,), (90.0,)], "x double")
    assert [r[0] for r in df.select(right_closed_bucket("x", AGE_EDGES_T)).collect()] == [0, 1, 1, 5]
    n = spark.createDataFrame([(50,), (51,)], "n long")
    assert [r[0] for r in n.select((F.col("n") > 50).cast("int")).collect()] == [0, 1]


def test_ordinal_unseen_is_minus_one(spark, tmp_path):
    train = spark.createDataFrame([("0",), ("2",), ("10",)], "c string")
    enc = OrdinalEncoder(["c"])
    with pytest.raises(RuntimeError):
        enc.transform(train)
    enc.fit(train).save(str(tmp_path / "ord"))
    loaded = OrdinalEncoder.load(spark, str(tmp_path / "ord"))
    test = spark.createDataFrame([(1, "10"), (2, "2"), (3, "7")], "k int, c string")
    got = [r["c"] for r in loaded.transform(test).orderBy("k").collect()]
    assert got == [1, 2, -1]


def test_frequency_encoding_shares(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",), ("None",)], "c string")
    enc = FrequencyEncoder(["c"]).fit(train)
    test = spark.createDataFrame([(1, "a"), (2, "None"), (3, "z")], "k int, c string")
    assert [r["c"] for r in enc.transform(test).orderBy("k").collect()] == [0.5, 0.25, 0.0]


def test_population_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    sc = StandardScaler(["x"]).fit(df)
    row = sc.state.first()
    assert row["x__mean"] == 4 and row["x__std"] == pytest.approx(3.535534, abs=1e-6)


def test_balanced_weights(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "y string")
    w = {r["y"]: r["weight"] for r in S.class_weights(df, "y").collect()}
    assert w["a"] == pytest.approx(2 / 3) and w["b"] == pytest.approx(2)


def test_ndcg_gains(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 7)], "r int")
    got = [r[0] for r in df.select(ndcg_gain("r", 5)).collect()]
    assert got == pytest.approx([1, 0.630930, 0.5, 0.430677, 0.386853, 0], abs=1e-6)


def test_accuracy_and_macro_f1(spark):
    rows = [("m", str(i), "0", "0") for i in range(3)] + [("m", "3", "1", "0")]
    ev = spark.createDataFrame(rows, "model_name string, user_id string, label string, prediction string")
    r = R.accuracy_f1(ev).first()
    assert r["accuracy"] == 0.75 and r["macro_f1"] == pytest.approx(0.428571, abs=1e-6)


def test_entropy_bounds(spark, sf_dir):
    from clickrank.plans.profiles import action_entropy

    rows = action_entropy(spark, sf_dir).collect()
    for r in rows:
        assert -1e-12 <= r["action_entropy"] <= math.log2(r["distinct_actions"]) + 1e-9
        if r["distinct_actions"] == 1:
            assert r["action_entropy"] == 0
