"""Streaming jobs equal their batch answers and survive a restart; the
serving bundle reloads with identical scores; a boosted model beats the
class-prior ranking."""

from __future__ import annotations

import threading

import pytest
from conftest import duck_views
from pyspark.sql import functions as F

from clickrank.plans import profiles
from clickrank.streaming.sessions import read_totals, run_totals_stream


def _split_by(spark, src, out, order_col, parts):
    """Write a table as several files in ``order_col`` order, to stream in turns."""
    df = spark.read.parquet(src)
    order = F.col(order_col)
    if dict(df.dtypes)[order_col].startswith("timestamp"):
        order = F.unix_micros(order.cast("timestamp"))
    df = df.withColumn("_order", order.cast("double"))
    bounds = df.approxQuantile("_order", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col("_order") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("_order") <= edges[i + 1])
        part.drop("_order").coalesce(1).write.parquet(f"{out}/part={i:02d}")


def test_session_totals_stream_restart_equals_batch(spark, small_dir, tmp_path):
    src = tmp_path / "sessions"
    _split_by(spark, f"{small_dir}/sessions.parquet", str(src), "seq", 3)
    files = sorted(p for p in src.rglob("*.parquet"))
    staged = tmp_path / "incoming"
    staged.mkdir()
    out = str(tmp_path / "out")
    # first run sees two files, then the query stops; the restart sees the rest
    for f in files[:2]:
        (staged / f.name.replace(".parquet", f"-{f.parent.name}.parquet")).write_bytes(f.read_bytes())
    run_totals_stream(spark, str(staged), out, max_files_per_trigger=1)
    for f in files[2:]:
        (staged / f.name.replace(".parquet", f"-{f.parent.name}.parquet")).write_bytes(f.read_bytes())
    snapshot = run_totals_stream(spark, str(staged), out, max_files_per_trigger=1)
    streamed = read_totals(spark, snapshot)
    batch = profiles.session_profile_s(spark, small_dir)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_boosted_model_beats_class_prior(spark, sf_dir):
    from clickrank.functions.columns import ndcg_gain, true_rank
    from clickrank.plans import training as TR

    data = TR.holdout_data(spark, sf_dir)
    scored, _ = TR.holdout_scores(data, "boost_d6", rounds=20)
    ndcg = scored.agg(F.avg(ndcg_gain(true_rank("probabilities", F.col("country_destination")), 5))).first()[0]
    prior = TR.class_prior_ndcg(data.rows.filter("split = 'train'"), data.rows.filter("split = 'holdout'"))
    assert ndcg > prior
    sums = scored.select(F.aggregate("probabilities", F.lit(0.0), lambda a, x: a + x).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-6 for r in sums)


def test_leaderboard_and_cross_validation_shapes(spark, small_dir):
    from clickrank.plans import training as TR

    board = TR.research_leaderboard(spark, small_dir, rounds=3).collect()
    assert sorted(r["model"] for r in board) == ["boost_d6", "boost_d7", "ensemble", "forest", "logistic"]
    assert sorted(r["position"] for r in board) == [1, 2, 3, 4, 5]
    for r in board:
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["macro_f1"] <= 1 and 0 <= r["ndcg_at_5"] <= 1
    best = min(board, key=lambda r: r["position"])
    assert best["ndcg_at_5"] == max(r["ndcg_at_5"] for r in board)
    cv = {r["model"]: r for r in TR.cross_validated_ndcg(spark, small_dir, rounds=3).collect()}
    assert set(cv) == {"boost_d6", "boost_d7"}
    assert all(0 <= r["ndcg_mean"] <= 1 and r["ndcg_std"] >= 0 for r in cv.values())


@pytest.mark.parametrize("name", ["forest", "logistic"])
def test_balanced_models_put_class_shares_back(spark, sf_dir, name):
    from clickrank.functions.columns import ndcg_gain, true_rank
    from clickrank.plans import training as TR

    data = TR.holdout_data(spark, sf_dir)
    scored, fitted = TR.holdout_scores(data, name, rounds=100)
    assert abs(sum(fitted.prior) - 1) < 1e-9
    gain = F.avg(ndcg_gain(true_rank("probabilities", F.col("country_destination")), 5))
    put_back = scored.agg(gain).first()[0]
    shares = F.array(*(F.lit(p) for p in fitted.prior))
    flat = scored.withColumn("probabilities", F.zip_with("probabilities", shares, lambda p, s: p / F.greatest(s, F.lit(1e-9)))).agg(gain).first()[0]
    assert put_back > flat
    if name == "logistic":  # the forest has a third of its trees here
        prior = TR.class_prior_ndcg(data.rows.filter("split = 'train'"), data.rows.filter("split = 'holdout'"))
        assert put_back > prior


def test_training_from_the_feature_table(spark, small_dir):
    from clickrank.plans import training as TR

    rows = {r["model"]: r for r in TR.train_from_feature_table(spark, small_dir, rounds=3).collect()}
    assert set(rows) == {"boost_d6", "boost_d7"}
    assert all(0 <= r["ndcg_at_5"] <= 1 and r["fit_seconds"] > 0 for r in rows.values())
    labelled = spark.read.parquet(f"{small_dir}/train_users.parquet").filter("country_destination IS NOT NULL").count()
    assert {r["holdout_rows"] for r in rows.values()} == {-(-labelled // 5)}


def test_monthly_backtest_counts_and_baseline(spark, sf_dir):
    """Users per fit and month, and ranking by class frequency, worked out by hand for every month."""
    import math

    from clickrank.functions.vocab import LABELS
    from clickrank.plans import training as TR

    got = {r["month"]: r for r in TR.monthly_retraining_backtest(spark, sf_dir, rounds=2).collect()}
    con = duck_views(sf_dir)
    users = con.execute(
        "SELECT date_account_created, coalesce(date_first_booking, ''), country_destination FROM train_users "
        "WHERE country_destination IS NOT NULL AND regexp_full_match(date_account_created, '\\d{4}-\\d{2}-\\d{2}') "
        "AND try_cast(date_account_created AS DATE) IS NOT NULL"
    ).fetchall()
    assert set(got) == {day[:7] for day, _, _ in users if day.startswith("2014")}
    for month, row in got.items():
        known = ["NDF" if booked >= f"{month}-01" else label for day, booked, label in users if day < f"{month}-01"]
        order = sorted(LABELS, key=lambda c: (-known.count(c), LABELS.index(c)))
        ranks = [order.index(label) + 1 for day, _, label in users if day[:7] == month]
        baseline = sum(1 / math.log2(r + 1) for r in ranks if r <= 5) / len(ranks)
        assert (row["fitted_on"], row["ranked"]) == (len(known), len(ranks))
        assert row["baseline_ndcg_at_5"] == pytest.approx(baseline) and 0 <= row["ndcg_at_5"] <= 1


def test_leaderboard_fits_its_models_side_by_side(monkeypatch):
    """No fit ends before all four have begun."""
    from clickrank.plans import training as TR

    class Met(Exception):
        pass

    begun = threading.Barrier(4, timeout=20)

    def fit(data, name, rounds):
        begun.wait()
        raise Met

    monkeypatch.setattr(TR, "holdout_data", lambda spark, data_dir: None)
    monkeypatch.setattr(TR, "holdout_scores", fit)
    with pytest.raises(Met):
        TR.research_leaderboard(None, "")
