"""Visits and booking paths in a click log, from per-user summaries of short spans of time.

No operator here orders a user's events.  They are summed up per span first, so
a busy user is a few rows per map task, and what is ordered afterwards is as
long as the log's time, however many events there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import event_order, seconds_between
from clickrank.functions.vocab import BOOKING_DETAILS, SEARCH_ACTIONS
from clickrank.operators.profile import KEY, SEQ, TS


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))


def visits(events: DataFrame, pause_seconds: int = 1800, key: str = KEY) -> DataFrame:
    """One row per visit: a user's events without a pause of more than ``pause_seconds`` between them.

    Events in one span as long as the pause are never apart, so whole spans are
    put together.  Events without a time are left out.
    """
    pause = pause_seconds * 1_000_000
    at = event_order(TS, SEQ)
    spans = events.filter(F.col(TS).isNotNull()).groupBy(key, F.floor((_micros(TS) - F.pmod(_micros(TS), F.lit(pause))) / pause).alias("span")).agg(
        F.min(TS).alias("started_at"),
        F.max(TS).alias("ended_at"),
        F.count(F.lit(1)).alias("actions"),
        F.min_by("action", at).alias("entry_action"),
        F.max_by("action", at).alias("exit_action"),
        F.max(F.coalesce(F.col("action_detail").isin(BOOKING_DETAILS), F.lit(False)).cast("int")).alias("booking_intent"),
    )
    in_time = Window.partitionBy(key).orderBy("span")
    before = F.lag("ended_at").over(in_time)
    starts = before.isNull() | (F.timestamp_diff("MICROSECOND", before, F.col("started_at")) > pause)
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(in_time))
    return numbered.groupBy(key, "visit").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        seconds_between(F.min("started_at"), F.max("ended_at")).alias("seconds"),
        F.sum("actions").alias("actions"),
        F.min_by("entry_action", "span").alias("entry_action"),
        F.max_by("exit_action", "span").alias("exit_action"),
        F.max("booking_intent").alias("booking_intent"),
    )


def booking_path(events: DataFrame, key: str = KEY) -> DataFrame:
    """Per user with timed events: whether they ``searched``, and ``intent_day``, the day of
    their first booking-intent event after a search (null without one).

    The last intent event of a day tells whether any of that day came after the first search.
    """
    at = event_order(TS, SEQ)
    days = events.filter(F.col(TS).isNotNull()).groupBy(key, F.to_date(TS).alias("day")).agg(
        F.min(F.when(F.col("action").isin(SEARCH_ACTIONS), at)).alias("first_search"),
        F.max(F.when(F.col("action_detail").isin(BOOKING_DETAILS), at)).alias("last_intent"),
    )
    with_intent = F.when(F.col("last_intent").isNotNull(), F.struct("day", "last_intent"))
    users = days.groupBy(key).agg(F.min("first_search").alias("first_search"), F.collect_list(with_intent).alias("intents"))
    later = F.filter("intents", lambda i: i["last_intent"] > F.col("first_search"))
    return users.select(
        key, F.col("first_search").isNotNull().alias("searched"), F.array_min(F.transform(later, lambda i: i["day"])).alias("intent_day")
    )
