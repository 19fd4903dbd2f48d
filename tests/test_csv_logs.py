"""Click logs from CSV files: one order however the log is cut, and profiles without some columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickrank.operators import profile as P
from clickrank.operators.encode import OneHotEncoder
from clickrank.sources.tables import read_events_csv

UNTIMED = ["session_duration", "avg_time_between_actions", "recency_gap", "session_count_per_day", "tod_morning", "tod_afternoon", "tod_evening", "tod_night"]


def write_log(folder, rows, sizes):
    """Cut made-up rows into files of the given sizes, named in order."""
    folder.mkdir()
    at = 0
    for i, n in enumerate(sizes):
        lines = ["user_id,action,secs_elapsed", *rows[at : at + n]]
        (folder / f"log-{i:02d}.csv").write_text("\n".join(lines) + "\n")
        at += n


def test_any_cut_gives_the_same_places(spark, tmp_path):
    rows = [f"u{random.Random(i).randint(0, 9)},a{i},{i}" for i in range(5000)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # several splits a file
    try:
        for n, sizes in enumerate(([5000], [1, 2999, 0, 1500, 500], [700] * 7 + [100])):
            write_log(tmp_path / str(n), rows, sizes)
            log = read_events_csv(spark, str(tmp_path / str(n)))
            found.append([(r["seq"], r["action"]) for r in log.orderBy("seq").collect()])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == [(i, f"a{i}") for i in range(5000)]
    assert found[1] == found[0] and found[2] == found[0]


def test_text_arrives_unchanged_and_bad_exports_fail(spark, tmp_path):
    write_log(tmp_path / "a", ['" u1 ","say ""hi"", \\ you",1', "\tu2,NaN,NaN"], [2])
    rows = read_events_csv(spark, str(tmp_path / "a"), required=("user_id", "action")).orderBy("seq").collect()
    assert [tuple(r) for r in rows] == [(" u1 ", 'say "hi", \\ you', 1.0, 0), ("\tu2", None, None, 1)]
    write_log(tmp_path / "b", [], [0])
    for folder, required in (("a", ("user_id", "device_type")), ("b", ("user_id",))):
        with pytest.raises(ValueError):
            read_events_csv(spark, str(tmp_path / folder), required=required)


def test_profile_of_a_log_without_times_devices_or_types(spark):
    # made-up clicks: ties go to the value that comes first in the file
    rows = [("u", "b", 3), ("u", "a", 1), ("u", "a", 5), ("u", "b", 9), ("v", "c", 4)]
    log = spark.createDataFrame(rows, "user_id string, action string, seq long")
    got = {r["user_id"]: r.asDict() for r in P.full_profile(log).collect()}
    u = got["u"]
    assert (u["first_action"], u["last_action"], u["top_action"], u["most_used_device"]) == ("a", "b", "a", "Unknown")
    assert u["session_start"] == u["session_end"] == "Unknown" and all(u[c] == 0 for c in UNTIMED)
    assert u["actions_per_second"] == u["total_actions"] == 4 and u["action_entropy"] == 1
    assert not {"unique_devices", "unique_action_types", "total_secs_elapsed", "device_diversity_ratio"} & set(u)
    assert [r["position"] for r in P.sequence_events(log).orderBy("user_id", "seq").collect()] == [1, 2, 3, 4, 1]
    assert P.activity_span(log).filter("session_duration <> 0").count() == 0


def test_one_hot_vectors_of_many_values(spark):
    n = 100_000
    values = spark.range(n).select(F.format_string("v%06d", "id").alias("c"), (F.col("id") % 3).alias("d"))
    encoder = OneHotEncoder(["c", "d"]).fit(values)
    some = spark.createDataFrame([("v000000", 2), ("v099999", 0), ("new", 9), (None, 1)], "c string, d long")
    got = {r["c"]: r["onehot"] for r in encoder.vectors(some).collect()}
    assert all(v.size == n + 3 for v in got.values())
    assert {c: v.indices.tolist() for c, v in got.items()} == {"v000000": [0, n + 2], "v099999": [n - 1, n], "new": [], None: [n + 1]}
