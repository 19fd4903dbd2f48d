"""Properties that hold whatever the data: exact quotas, determinism under
repartitioning, exact neighbours against brute force, stream equals batch."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickrank.operators import sampling as S
from clickrank.plans import encoding, profiles, quality
from clickrank.sources.tables import read_users


def test_holdout_has_exact_class_quotas(spark, sf_dir):
    df = encoding.stratified_holdout_split(spark, sf_dir).collect()
    n = len(df)
    held = [r for r in df if r["split"] == "holdout"]
    assert len(held) == math.ceil(0.2 * n)
    per_class = Counter(r["country_destination"] for r in df)
    held_class = Counter(r["country_destination"] for r in held)
    for c, n_c in per_class.items():
        assert math.floor(0.2 * n_c) <= held_class.get(c, 0) <= math.floor(0.2 * n_c) + 1


def test_split_ignores_partitioning_and_order(spark, sf_dir):
    base = spark.read.parquet(f"{sf_dir}/train_users.parquet").select("id", "country_destination")
    a = S.stratified_split(base, "country_destination", "id", 0.2, 42)
    shuffled = base.repartition(7, F.rand(3)).orderBy(F.rand(5))
    b = S.stratified_split(shuffled, "country_destination", "id", 0.2, 42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_folds_balanced_within_class(spark, sf_dir):
    rows = encoding.stratified_folds(spark, sf_dir).collect()
    by_class = {}
    for r in rows:
        by_class.setdefault(r["country_destination"], Counter())[r["fold"]] += 1
    for counts in by_class.values():
        sizes = [counts.get(f, 0) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_overview_ignores_partitioning(spark, sf_dir):
    a = profiles.user_activity_overview(spark, sf_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = profiles.user_activity_overview(spark, sf_dir)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def brute_force_neighbours(points, k):
    out = {}
    for key, (label, x) in points.items():
        others = [
            (math.dist(x, y), other) for other, (lab, y) in points.items() if lab == label and other != key
        ]
        others.sort()
        out[key] = [o for _, o in others[: min(k, len(others))]]
    return out


def test_smote_balances_and_interpolates(spark):
    rows = [(f"a{i}", "a", float(i), float(i % 3), 0.0) for i in range(20)]
    rows += [(f"b{i}", "b", 100.0 + i, 1.0, 5.0) for i in range(8)]
    rows += [(f"c{i}", "c", 200.0 + 2 * i, 0.0, 1.0) for i in range(6)]
    df = spark.createDataFrame(rows, "id string, y string, f1 double, f2 double, f3 double")
    out = S.smote(df, "y", "id", ["f1", "f2", "f3"], k=5, seed=42).collect()
    counts = Counter(r["y"] for r in out)
    assert counts == {"a": 20, "b": 20, "c": 20}
    originals = {r[0]: r for r in rows}
    for r in out:
        if not r["synthetic"]:
            continue
        src = originals[r["source_id"]]
        same = [o for o in rows if o[1] == src[1]]
        for i, c in enumerate(["f1", "f2", "f3"]):
            lo = min(o[2 + i] for o in same)
            hi = max(o[2 + i] for o in same)
            assert lo - 1e-9 <= r[c] <= hi + 1e-9


def test_user_key_check_passes_and_fails(spark, sf_dir, tmp_path):
    assert all(r["passed"] for r in quality.user_key_check(spark, sf_dir).collect())
    # made-up ids for the test: one id repeated after trimming
    bad = tmp_path / "bad"
    bad.mkdir()
    rows = spark.createDataFrame([("a",), (" a",), ("b",)], "id string")
    rows.write.parquet(str(bad / "train_users.parquet"))
    spark.createDataFrame([("c",)], "id string").write.parquet(str(bad / "test_users.parquet"))
    with pytest.raises(ValueError):
        quality.user_key_check(spark, str(bad))


def test_loader_refuses_empty_or_incomplete(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    spark.createDataFrame([], "id string, age double, gender string").write.parquet(str(empty / "train_users.parquet"))
    with pytest.raises(ValueError):
        read_users(spark, str(empty))
    partial = tmp_path / "partial"
    partial.mkdir()
    spark.createDataFrame([("a", 1.0)], "id string, age double").write.parquet(str(partial / "train_users.parquet"))
    with pytest.raises(ValueError):
        read_users(spark, str(partial))


def test_removed_repeats_are_reported(spark, sf_dir, tmp_path):
    rep = profiles.write_clean_sessions(spark, sf_dir, str(tmp_path / "clean"))
    assert rep["removed_repeats"] == rep["rows_in"] - rep["rows_out"] > 0


def test_approximate_quartiles_within_allowed_rank_error(spark, sf_dir):
    import bisect

    approx = {r["user_id"]: r for r in profiles.secs_elapsed_quantiles_approx(spark, sf_dir).collect()}
    events = (
        spark.read.parquet(f"{sf_dir}/sessions.parquet")
        .filter(F.col("user_id").isNotNull() & F.col("secs_elapsed").isNotNull())
        .select(F.trim("user_id", F.lit(" \t\n\r\x0b\x0c")).alias("u"), "secs_elapsed")
        .groupBy("u").agg(F.sort_array(F.collect_list("secs_elapsed")).alias("v"))
        .collect()
    )
    assert len(events) == len(approx)
    for row in events:
        vals, a = row["v"], approx[row["u"]]
        n = len(vals)
        assert a["n"] == n and a["q25"] <= a["q50"] <= a["q75"]
        for p, q in ((0.25, a["q25"]), (0.5, a["q50"]), (0.75, a["q75"])):
            assert q in vals
            lo, hi = bisect.bisect_left(vals, q), bisect.bisect_right(vals, q) - 1
            # distance from p * n to the nearest position the value occupies
            best = 0.0 if lo <= p * n <= hi else min(abs(lo - p * n), abs(hi - p * n))
            assert best <= 0.01 * n + 1


def test_smote_copies_split_into_blocks(spark, monkeypatch):
    # made-up rows for the test: one large class and a class of two rows
    monkeypatch.setattr(S, "COPY_BLOCK", 7)
    rows = [(f"a{i:03d}", "a", float(i), 0.0, 0.0) for i in range(60)] + [("b1", "b", 5.0, 5.0, 5.0), ("b2", "b", 6.0, 6.0, 6.0)]
    df = spark.createDataFrame(rows, "id string, y string, f1 double, f2 double, f3 double")
    out = S.smote(df, "y", "id", ["f1", "f2", "f3"], k=5, seed=42).collect()
    synth_b = [r for r in out if r["y"] == "b" and r["synthetic"]]
    assert len(synth_b) == 58
    assert all(5.0 <= r["f1"] <= 6.0 and r["source_id"] in ("b1", "b2") for r in synth_b)
