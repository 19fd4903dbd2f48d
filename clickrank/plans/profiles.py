"""Named click-log jobs: per-user activity profiles and event-level views.

Every job takes ``(spark, data_dir)`` and reads ``sessions`` (and the user
tables where it needs them) from that folder.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import strict_date, strip_ws
from clickrank.functions.vocab import FUNNEL_STEPS
from clickrank.operators import profile as P
from clickrank.operators.clean import count_rows_as_run
from clickrank.operators.users import fill_user_categories
from clickrank.operators.visits import booking_path, visits
from clickrank.session import work_path
from clickrank.sources.tables import read_table

log = logging.getLogger(__name__)

_UNKNOWN = "Unknown"
_NAN = ("nan",)


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sessions")


def all_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed ids of training and test users together."""
    ids = [
        read_table(spark, data_dir, t).select(strip_ws("id").alias("id"))
        for t in ("train_users", "test_users")
    ]
    return ids[0].unionByName(ids[1])


def user_activity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, with or without events: activity counts, most used action
    and device (ties to the value seen first), first and last action, and the
    entropy of the action mix.  Users without events get zeros, ``None`` texts
    and ``no_session`` = 1."""
    events = P.prepare_events(
        _sessions(spark, data_dir),
        drop_null_user=True,
        text_fill={"action": (_UNKNOWN, _NAN), "device_type": (_UNKNOWN, _NAN)},
        secs_fill=0.0,
        dedupe=True,
    )
    prof = P.activity_overview(events).withColumnRenamed("user_id", "id")
    users = all_user_ids(spark, data_dir)
    joined = users.join(prof, "id", "left")
    has = F.col("total_actions").isNotNull()
    return joined.select(
        "id",
        F.coalesce("total_actions", F.lit(0)).cast("long").alias("total_actions"),
        F.coalesce("unique_actions", F.lit(0)).cast("long").alias("unique_actions"),
        F.coalesce("unique_devices", F.lit(0)).cast("long").alias("unique_devices"),
        F.coalesce("top_action", F.lit("None")).alias("top_action"),
        F.coalesce("first_action", F.lit("None")).alias("first_action"),
        F.coalesce("last_action", F.lit("None")).alias("last_action"),
        F.coalesce("most_used_device", F.lit("None")).alias("most_used_device"),
        F.coalesce("action_entropy", F.lit(0.0)).alias("action_entropy"),
        F.when(has, F.lit(0)).otherwise(F.lit(1)).alias("no_session"),
    )


def _tr_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prepare_events(
        _sessions(spark, data_dir),
        drop_null_user=True,
        drop_empty_user=True,
        text_fill={
            "action": ("unknown", ()),
            "action_type": ("unknown", ()),
            "action_detail": ("unknown", ()),
        },
        secs_fill=0.0,
    )


def session_profile_t(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-5 preset profile: nine per-user counts, second statistics and modes."""
    return P.common_profile(_tr_events(spark, data_dir), research=False)


def session_profile_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research preset profile: the top-5 profile plus median and spread of
    seconds, distinct types and details, and booking, search and review counts."""
    return P.common_profile(_tr_events(spark, data_dir), research=True)


def session_profile_s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving profile: non-null actions and total seconds per user."""
    events = P.prepare_events(_sessions(spark, data_dir), drop_null_user=True, drop_empty_user=True)
    return P.action_totals(events)


def clean_events_p(sessions: DataFrame) -> DataFrame:
    """The modular pipeline's event cleaning: ``Unknown`` for null or ``nan``
    texts (events without a user form the user ``Unknown``), 0 for null
    seconds, then repeat removal keeping the smallest seq."""
    cats = ["user_id", "action", "action_type", "action_detail", "device_type"]
    return P.prepare_events(
        sessions,
        text_fill={c: (_UNKNOWN, _NAN) for c in cats},
        secs_fill=0.0,
        dedupe=True,
    )


def clean_sessions_p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned click log with each user's events numbered in event order; the
    number of removed repeats is logged."""
    path = work_path(spark, "clean-sessions")
    report = write_clean_sessions(spark, data_dir, path)
    log.info("click log: %(rows_in)d rows read, %(removed_repeats)d repeats removed", report)
    return P.sequence_events(spark.read.parquet(f"{path}/events")).drop("prev_ts")


def write_clean_sessions(spark: SparkSession, data_dir: str, path: str) -> dict:
    """Write the cleaned events to ``path``/events and the row counts to ``path``/report; returns the counts."""
    raw, obs_in = count_rows_as_run(_sessions(spark, data_dir), "sessions_in")
    cleaned, obs_out = count_rows_as_run(clean_events_p(raw), "sessions_out")
    cleaned.write.parquet(f"{path}/events")
    rows_in, rows_out = obs_in.get["rows"], obs_out.get["rows"]
    report = {"rows_in": rows_in, "rows_out": rows_out, "removed_repeats": rows_in - rows_out}
    spark.createDataFrame([report], "rows_in long, rows_out long, removed_repeats long").write.parquet(f"{path}/report")
    return report


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each action directly follows another in one user's history, by
    how many users, and how likely that step is.  Anonymous events are left out.

    Events meet their successor by user and position, so a busy user's history
    is spread over many tasks.
    """
    events = clean_events_p(_sessions(spark, data_dir)).filter(~F.col("user_id").isin(_UNKNOWN, ""))
    placed = P.sequence_events(events).select("user_id", "position", "action")
    following = placed.select("user_id", (F.col("position") - 1).alias("position"), F.col("action").alias("next_action"))
    # counted per user first: a common pair of actions is then few rows
    per_user = placed.join(following, ["user_id", "position"]).groupBy("user_id", "action", "next_action").count()
    pairs = per_user.groupBy("action", "next_action").agg(
        F.sum("count").alias("transitions"), F.count(F.lit(1)).alias("users")
    )
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("action"))
    return pairs.select("action", "next_action", "transitions", "users", share.alias("probability"))


def user_visits(spark: SparkSession, data_dir: str, pause_seconds: int = 1800) -> DataFrame:
    """Each user's click history split into visits wherever they paused for more
    than half an hour: length, number of actions, entry and exit action, and
    whether booking was intended.  Anonymous and untimed events are left out."""
    events = clean_events_p(_sessions(spark, data_dir)).filter(~F.col("user_id").isin(_UNKNOWN, ""))
    return visits(events, pause_seconds)


def booking_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each marketing channel get from signup to any activity, a
    search, booking intent after a search, and a booking from that day on.

    Each step counts only users who also took the steps before it.
    """
    paths = booking_path(clean_events_p(_sessions(spark, data_dir)))
    users = fill_user_categories(read_table(spark, data_dir, "train_users"), ["affiliate_channel"])
    joined = users.select("affiliate_channel", strip_ws("id").alias("user_id"), strict_date("date_first_booking").alias("booked")).join(
        paths, "user_id", "left"
    )
    reached = (
        F.when(F.col("booked") >= F.col("intent_day"), 5)
        .when(F.col("intent_day").isNotNull(), 4)
        .when(F.col("searched"), 3)
        .when(F.col("searched").isNotNull(), 2)
        .otherwise(1)
    )
    counts = joined.groupBy("affiliate_channel").agg(*[F.count_if(reached >= i).alias(name) for i, name in enumerate(FUNNEL_STEPS, 1)])
    before = [None, *FUNNEL_STEPS]
    steps = [
        F.struct(
            F.lit(i).alias("step"),
            F.lit(name).alias("name"),
            F.col(name).alias("users"),
            (F.col(name) / F.col(FUNNEL_STEPS[0])).alias("share_of_signups"),
            (F.try_divide(name, before[i - 1]) if i > 1 else F.lit(None).cast("double")).alias("share_of_previous"),
        )
        for i, name in enumerate(FUNNEL_STEPS, 1)
    ]
    return counts.select("affiliate_channel", F.inline(F.array(*steps)))


def session_profile_p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modular-pipeline profile: 25 behavioural features per user from the
    cleaned click log (counts, modes, order, span, rates, time of day,
    seconds, entropy)."""
    return P.full_profile(clean_events_p(_sessions(spark, data_dir)))


def _unknown_user_events(spark: SparkSession, data_dir: str, device: bool, nan_tokens: bool):
    tokens = _NAN if nan_tokens else ()
    fill = {"action": (_UNKNOWN, tokens)}
    if device:
        fill["device_type"] = (_UNKNOWN, tokens)
    return P.prepare_events(
        _sessions(spark, data_dir), anonymous=_UNKNOWN, text_fill=fill, dedupe=True
    )


def action_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shannon entropy in bits of each user's action mix, with its counts."""
    return P.entropy_profile(_unknown_user_events(spark, data_dir, False, True))


def first_last_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first and last action in event order, with their seq."""
    return P.first_last(_unknown_user_events(spark, data_dir, False, True))


def top_action_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent action and device per user, ties to the value seen first."""
    return P.top_values_first_seen(_unknown_user_events(spark, data_dir, True, True))


def activity_span_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user span, mean gap, rates, diversity ratios and high-activity flag."""
    return P.activity_span(_unknown_user_events(spark, data_dir, True, False))


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between each event and the same user's previous event."""
    events = P.prepare_events(_sessions(spark, data_dir), drop_null_user=True)
    return P.event_gaps(events.select("user_id", "timestamp", "seq"))


def recency_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each user's last timestamp to the latest timestamp of the log."""
    events = P.prepare_events(_sessions(spark, data_dir), anonymous=_UNKNOWN)
    return P.recency(events.select("user_id", "timestamp"))


def time_of_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning, afternoon, evening or night flag of each user's first action."""
    events = P.prepare_events(_sessions(spark, data_dir), anonymous=_UNKNOWN)
    return P.time_of_day(events.select("user_id", "timestamp"))


def intent_ratios(
    spark: SparkSession, data_dir: str, messaging_actions: Sequence[str] = ("message_host",)
) -> DataFrame:
    """Shares of each user's actions that are searches, booking steps or messages."""
    events = P.prepare_events(_sessions(spark, data_dir), drop_null_user=True)
    return P.intent_ratios(events, messaging_actions)


def action_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's actions in event order, joined into one text document."""
    events = P.prepare_events(_sessions(spark, data_dir), drop_null_user=True).filter(
        F.col("action").isNotNull()
    )
    return P.action_documents(events)


def action_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term and document frequencies and TF-IDF of actions over users' documents."""
    events = P.prepare_events(_sessions(spark, data_dir), drop_null_user=True).filter(
        F.col("action").isNotNull()
    )
    return P.action_tfidf(events)


def secs_elapsed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-user quartiles of seconds per action."""
    events = P.prepare_events(_sessions(spark, data_dir), drop_null_user=True)
    return P.secs_quantiles_approx(events)


def profile_cold_start_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving profile attached to every training user; users without events
    get zero totals and ``has_session`` = 0."""
    events = P.prepare_events(_sessions(spark, data_dir), drop_null_user=True, drop_empty_user=True)
    totals = P.action_totals(events).withColumn("_has", F.lit(1))
    users = read_table(spark, data_dir, "train_users").select("id")
    joined = users.join(totals, strip_ws(users["id"]) == totals["user_id"], "left")
    return joined.select(
        users["id"],
        F.coalesce("total_actions", F.lit(0)).cast("long").alias("total_actions"),
        F.coalesce("total_time", F.lit(0.0)).alias("total_time"),
        F.coalesce("_has", F.lit(0)).alias("has_session"),
    )


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with and without logged activity per user table, and log users
    that match no account."""
    log_ids = (
        _sessions(spark, data_dir)
        .filter(F.col("user_id").isNotNull())
        .select(strip_ws("user_id").alias("uid"))
        .distinct()
    )
    tables = []
    for t in ("train_users", "test_users"):
        ids = read_table(spark, data_dir, t).select(strip_ws("id").alias("uid"), F.lit(t).alias("table"))
        tables.append(ids)
    users = tables[0].unionByName(tables[1])
    flagged = users.join(log_ids.withColumn("_hit", F.lit(1)), "uid", "left")
    per_table = flagged.groupBy("table").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("_hit").alias("with_events"),
    )
    unmatched = F.broadcast(
        log_ids.join(users.select("uid"), "uid", "left_anti").agg(
            F.count(F.lit(1)).alias("unmatched_log_users")
        )
    )
    return per_table.crossJoin(unmatched).select(
        "table",
        "users",
        "with_events",
        (F.col("users") - F.col("with_events")).alias("without_events"),
        (F.col("with_events") / F.col("users")).alias("share_with_events"),
        "unmatched_log_users",
    )
