"""Visits, booking paths and drift on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from clickrank.operators.drift import cumulative_drift, share_drift
from clickrank.operators.visits import booking_path, visits

EVENTS = "user_id string, action string, action_detail string, timestamp timestamp_ntz, seq bigint"


def at(s):
    return dt.datetime.fromisoformat(s)


def test_only_pauses_of_more_than_half_an_hour_split_visits(spark):
    rows = [
        ("u", "c", None, at("2014-03-02 00:20:00"), 1),
        ("u", "a", None, at("2014-03-01 23:20:00"), 9),
        ("u", "b", "pending", at("2014-03-01 23:50:00"), 8),  # exactly 30 minutes, then past midnight
        ("u", "e", None, at("2014-03-02 00:50:00.000001"), 2),
        ("u", "d", None, at("2014-03-02 00:50:00.000001"), 3),
        ("u", "x", None, None, 4),
        ("v", "z", None, at("1969-12-31 23:59:59"), 5),
    ]
    got = {(r["user_id"], r["visit"]): r for r in visits(spark.createDataFrame(rows, EVENTS)).collect()}
    assert set(got) == {("u", 1), ("u", 2), ("v", 1)}
    first, second = got["u", 1], got["u", 2]
    assert (first["entry_action"], first["exit_action"], first["actions"], first["seconds"], first["booking_intent"]) == ("a", "c", 3, 3600.0, 1)
    assert (second["entry_action"], second["exit_action"], second["actions"], second["seconds"], second["booking_intent"]) == ("e", "d", 2, 0.0, 0)


def test_intent_counts_from_the_first_search_on(spark):
    rows = [
        ("early", "view", "pending", at("2014-03-01 10:00:00"), 1),
        ("early", "search", None, at("2014-03-01 11:00:00"), 2),
        ("tie", "search", None, at("2014-03-01 10:00:00"), 3),
        ("tie", "view", "pending", at("2014-03-01 10:00:00"), 4),
        ("later", "view", "pending", at("2014-03-01 10:00:00"), 5),
        ("later", "search", None, at("2014-03-01 11:00:00"), 6),
        ("later", "view", "pending", at("2014-03-03 10:00:00"), 7),
        ("later", "view", "pending", at("2014-03-04 10:00:00"), 8),
        ("none", "view", "pending", at("2014-03-04 10:00:00"), 9),
    ]
    got = {r["user_id"]: (r["searched"], r["intent_day"]) for r in booking_path(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == {"early": (True, None), "tie": (True, dt.date(2014, 3, 1)), "later": (True, dt.date(2014, 3, 3)), "none": (False, None)}


def drift_by_hand(ours, theirs, cumulative):
    def share(side, x):
        return sum(v <= x if cumulative else v == x for v in side) / len(side)

    gaps = [abs(share(ours, x) - share(theirs, x)) for x in {*ours, *theirs}]
    return max(gaps) if cumulative else sum(gaps) / 2


@pytest.mark.parametrize("measure", [share_drift, cumulative_drift])
def test_drift_equals_its_definition(spark, measure):
    base = [1.0, 2.0, 2.0, 3.0, 8.0, 9.0, 0.0, 0.0]
    groups = {"same": base, "twice": base * 2, "above": [10.0, 11.0], "below": [-1.0], "mixed": [2.0, 2.0, 2.5, 9.0, -4.0], "gap": [4.0, 5.0]}
    rows = spark.createDataFrame([(g, "i", v) for g, values in groups.items() for v in [*values, None]], "g string, input string, value double")
    theirs = spark.createDataFrame([("i", v) for v in [*base, None]], "input string, value double")
    got = {r["g"]: r["drift"] for r in measure(rows, theirs, "g").collect()}
    expected = {g: drift_by_hand(values, base, measure is cumulative_drift) for g, values in groups.items()}
    assert got == pytest.approx(expected)
