"""Per-user behavioural profiles from a click log.

Design for skew: one account may hold a large share of the log, so no
operator here sends all of one user's rows to one task.

* Counts, modes, distinct counts, first/last values and entropy come from a
  single *value-count table*: each event is exploded into ``(user, dim,
  value)`` rows and grouped with map-side partial aggregation, so a hot user
  contributes only one partial row per (dimension, value) and map task.
* Order-dependent per-event results (position numbers, gaps to the previous
  event, ordered documents) are computed within ``(user, time chunk)`` groups
  and stitched together with a small per-chunk summary table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions.columns import event_order, seconds_between, strip_ws
from clickrank.functions.vocab import BOOKING_DETAILS, REVIEW_ACTIONS, SEARCH_ACTIONS

KEY = "user_id"
TS = "timestamp"
SEQ = "seq"


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------


def with_time(events: DataFrame) -> DataFrame:
    """The log with a time column.  A log without one gets null times: its order
    is then the file order alone, and spans and rates over time come to nothing."""
    return events if TS in events.columns else events.withColumn(TS, F.lit(None).cast("timestamp_ntz"))


def text_or_unknown(events: DataFrame, name: str) -> Column:
    """A text column, or ``Unknown`` in every row of a log that lacks it."""
    return F.col(name) if name in events.columns else F.lit("Unknown")


def value_counts(
    events: DataFrame,
    dims: Mapping[str, Column],
    key: str = KEY,
    order: Column | None = None,
) -> DataFrame:
    """Count events per (key, dimension, value), with the first and last event order.

    Output columns: key, dim, value, cnt, first_ord, last_ord (the ord columns
    only when ``order`` is given).  Null values are kept as their own group.
    """
    arr = F.array(
        *[F.struct(F.lit(n).alias("dim"), c.cast("string").alias("value")) for n, c in dims.items()]
    )
    cols = [F.col(key)]
    if order is not None:
        cols.append(order.alias("ord"))
    exploded = events.select(*cols, F.inline(arr))
    aggs = [F.count(F.lit(1)).alias("cnt")]
    if order is not None:
        aggs += [F.min("ord").alias("first_ord"), F.max("ord").alias("last_ord")]
    return exploded.groupBy(key, "dim", "value").agg(*aggs)


def _in_dim(dim: str, non_null: bool = False) -> Column:
    cond = F.col("dim") == dim
    if non_null:
        cond = cond & F.col("value").isNotNull()
    return cond


def distinct_of(dim: str, non_null: bool = True) -> Column:
    return F.count_if(_in_dim(dim, non_null))


def total_of(dim: str) -> Column:
    return F.coalesce(F.sum(F.when(_in_dim(dim), F.col("cnt"))), F.lit(0)).cast("long")


def mode_first_seen(dim: str) -> Column:
    """Most frequent non-null value; ties go to the value whose first event is earliest."""
    c = _in_dim(dim, True)
    return F.min_by(F.col("value"), F.when(c, F.struct(-F.col("cnt"), F.col("first_ord"))))


def mode_count(dim: str) -> Column:
    c = _in_dim(dim, True)
    return F.max(F.when(c, F.col("cnt")))


def mode_smallest(dim: str) -> Column:
    """Most frequent non-null value; ties go to the smallest value by code point."""
    c = _in_dim(dim, True)
    return F.min_by(F.col("value"), F.when(c, F.struct(-F.col("cnt"), F.col("value"))))


def first_value(dim: str) -> Column:
    c = _in_dim(dim)
    return F.min_by(F.col("value"), F.when(c, F.col("first_ord")))


def last_value(dim: str) -> Column:
    c = _in_dim(dim)
    return F.max_by(F.col("value"), F.when(c, F.col("last_ord")))


def entropy_of(dim: str) -> Column:
    """Shannon entropy in bits of the value shares of ``dim``.

    With counts c and total N: H = log2(N) - sum(c*log2(c)) / N, kept within
    [0, log2(distinct values)] against rounding.
    """
    c = _in_dim(dim)
    n = F.sum(F.when(c, F.col("cnt")))
    s = F.sum(F.when(c, F.col("cnt") * F.log2(F.col("cnt"))))
    d = F.count_if(c)
    h = F.log2(n) - s / n
    return F.when(d <= 1, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.log2(d), h)))


def order_chunk(ts: str = TS, seq: str = SEQ, seq_block: int = 1 << 20) -> Column:
    """A chunk key that is monotone in event order: the hour of timed events,
    then blocks of file positions for untimed ones (which sort last)."""
    return F.struct(
        F.col(ts).isNull().alias("ts_missing"),
        F.date_trunc("hour", F.col(ts)).alias("hour"),
        F.when(F.col(ts).isNull(), F.floor(F.col(seq) / F.lit(seq_block))).alias("block"),
    )


def sequence_events(
    events: DataFrame, key: str = KEY, ts: str = TS, seq: str = SEQ
) -> DataFrame:
    """Add ``position`` (1-based rank in event order within the key) and
    ``prev_ts`` (timestamp of the key's previous event).

    Windows run per (key, hour), so a hot key is split into many tasks; a
    per-chunk summary supplies each chunk's starting offset and the last
    timestamp of the chunk before it.
    """
    w_in = Window.partitionBy(key, "_chunk").orderBy(
        F.col(ts).isNull(), F.col(ts), F.col(seq)
    )
    staged = (
        (events if ts in events.columns else with_time(events)).withColumn("_chunk", order_chunk(ts, seq))
        .withColumn("_pos", F.row_number().over(w_in))
        .withColumn("_prev", F.lag(ts).over(w_in))
    )
    summary = staged.groupBy(key, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.max(ts).alias("_last_ts")
    )
    w_chunks = Window.partitionBy(key).orderBy("_chunk")
    summary = summary.select(
        key,
        "_chunk",
        F.coalesce(
            F.sum("_n").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last_ts").over(w_chunks).alias("_chunk_prev"),
    )
    joined = staged.join(summary, [key, "_chunk"], "inner")
    return joined.select(
        *events.columns,
        (F.col("_offset") + F.col("_pos")).cast("int").alias("position"),
        F.when(F.col("_pos") == 1, F.col("_chunk_prev")).otherwise(F.col("_prev")).alias("prev_ts"),
    )


# --------------------------------------------------------------------------
# Event preparation
# --------------------------------------------------------------------------


def prepare_events(
    sessions: DataFrame,
    *,
    anonymous: str | None = None,
    drop_null_user: bool = False,
    drop_empty_user: bool = False,
    text_fill: Mapping[str, tuple[str, Sequence[str]]] | None = None,
    secs_fill: float | None = None,
    dedupe: bool = False,
    key: str = KEY,
    seq: str = SEQ,
) -> DataFrame:
    """Trim the user key and apply one recipe's fills and repeat removal.

    ``anonymous`` names the pseudo-user that collects events with no user;
    ``text_fill`` maps a column to (fill value, extra tokens treated as null).
    Repeats are removed after the fills, comparing every column but ``seq``.
    """
    df = sessions
    if drop_null_user or drop_empty_user:
        # trimming keeps nulls null: filtering the raw key lets the scan skip them
        df = df.filter(F.col(key).isNotNull())
    df = df.withColumn(key, strip_ws(F.col(key)))
    if drop_empty_user:
        df = df.filter(F.col(key) != "")
    if anonymous is not None:
        df = df.withColumn(key, F.coalesce(F.col(key), F.lit(anonymous)))
    for c, (value, tokens) in (text_fill or {}).items():
        if c not in df.columns:
            continue
        cond = F.col(c).isNull()
        if tokens:
            cond = cond | F.col(c).isin(list(tokens))
        df = df.withColumn(c, F.when(cond, F.lit(value)).otherwise(F.col(c)))
    if secs_fill is not None and "secs_elapsed" in df.columns:
        df = df.withColumn("secs_elapsed", F.coalesce(F.col("secs_elapsed"), F.lit(secs_fill)))
    if dedupe:
        payload = [c for c in df.columns if c != seq]
        df = df.groupBy(*payload).agg(F.min(seq).alias(seq)).select(*sessions.columns)
    return df


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------


def activity_overview(events: DataFrame, key: str = KEY) -> DataFrame:
    """Counts, modes (first-seen ties), first/last action and action entropy per user."""
    vc = value_counts(
        with_time(events),
        {"action": F.col("action"), "device": text_or_unknown(events, "device_type")},
        key=key,
        order=event_order(TS, SEQ),
    )
    return vc.groupBy(key).agg(
        total_of("action").alias("total_actions"),
        distinct_of("action").alias("unique_actions"),
        distinct_of("device").alias("unique_devices"),
        mode_first_seen("action").alias("top_action"),
        first_value("action").alias("first_action"),
        last_value("action").alias("last_action"),
        mode_first_seen("device").alias("most_used_device"),
        entropy_of("action").alias("action_entropy"),
    )


def entropy_profile(events: DataFrame, key: str = KEY) -> DataFrame:
    """Event count, distinct actions and action entropy per user."""
    vc = value_counts(events, {"action": F.col("action")}, key=key)
    return vc.groupBy(key).agg(
        total_of("action").alias("events"),
        distinct_of("action", non_null=False).alias("distinct_actions"),
        entropy_of("action").alias("action_entropy"),
    )


def first_last(events: DataFrame, key: str = KEY) -> DataFrame:
    """First and last action in event order, with the seq of those events."""
    o = event_order(TS, SEQ)
    return with_time(events).groupBy(key).agg(
        F.min_by(F.struct(F.col("action"), F.col(SEQ)), o).alias("f"),
        F.max_by(F.struct(F.col("action"), F.col(SEQ)), o).alias("l"),
    ).select(
        key,
        F.col("f.action").alias("first_action"),
        F.col("l.action").alias("last_action"),
        F.col("f.seq").alias("first_seq"),
        F.col("l.seq").alias("last_seq"),
    )


def top_values_first_seen(events: DataFrame, key: str = KEY) -> DataFrame:
    """Most frequent action and device per user, ties to the value seen first."""
    vc = value_counts(
        with_time(events),
        {"action": F.col("action"), "device": text_or_unknown(events, "device_type")},
        key=key,
        order=event_order(TS, SEQ),
    )
    return vc.groupBy(key).agg(
        mode_first_seen("action").alias("top_action"),
        mode_count("action").alias("top_action_count"),
        mode_first_seen("device").alias("most_used_device"),
        mode_count("device").alias("device_count"),
    )


def activity_span(events: DataFrame, key: str = KEY, high_activity: int = 50) -> DataFrame:
    """Span, mean gap, daily and per-second rates, diversity ratios, high-activity flag."""
    arr = F.array(
        F.struct(F.lit("action").alias("dim"), F.col("action").alias("value")),
        F.struct(F.lit("device").alias("dim"), text_or_unknown(events, "device_type").alias("value")),
    )
    exploded = with_time(events).select(key, F.col(TS).alias("ts"), F.inline(arr))
    is_a = F.col("dim") == "action"
    vc = exploded.groupBy(key, "dim", "value").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count(F.when(is_a, F.col("ts"))).alias("k"),
        F.min(F.when(is_a, F.col("ts"))).alias("t0"),
        F.max(F.when(is_a, F.col("ts"))).alias("t1"),
    )
    per_user = vc.groupBy(key).agg(
        total_of("action").alias("n"),
        F.sum("k").alias("k"),
        F.min("t0").alias("session_start"),
        F.max("t1").alias("session_end"),
        distinct_of("action", non_null=False).alias("unique_actions"),
        distinct_of("device", non_null=False).alias("unique_devices"),
    )
    return per_user.select(key, *span_rate_columns(high_activity))


def span_rate_columns(high_activity: int = 50) -> list[Column]:
    """Columns derived from n, k, session_start, session_end, unique_actions, unique_devices."""
    n, k = F.col("n"), F.col("k")
    duration = F.when(k > 0, seconds_between("session_start", "session_end")).otherwise(F.lit(0.0))
    return [
        F.col("session_start"),
        F.col("session_end"),
        duration.alias("session_duration"),
        F.when(k >= 2, duration / (k - 1)).otherwise(F.lit(0.0)).alias("avg_time_between_actions"),
        F.when(k > 0, n / F.greatest(duration / F.lit(86400.0), F.lit(1.0)))
        .otherwise(F.lit(0.0))
        .alias("session_count_per_day"),
        (n / F.greatest(duration, F.lit(1.0))).alias("actions_per_second"),
        (F.col("unique_actions") / (n + 1)).alias("action_diversity_ratio"),
        (F.col("unique_devices") / F.greatest(n, F.lit(1))).alias("device_diversity_ratio"),
        (n > F.lit(high_activity)).cast("int").alias("high_activity_flag"),
    ]


def event_gaps(events: DataFrame, key: str = KEY) -> DataFrame:
    """Seconds from each event to the same user's previous event in event order."""
    seqd = sequence_events(events, key=key)
    return seqd.select(
        SEQ, key, seconds_between(F.col("prev_ts"), F.col(TS)).alias("gap_seconds")
    )


def latest_time(events: DataFrame) -> DataFrame:
    """One row: the latest non-null timestamp of the whole log (the recency anchor)."""
    return events.agg(F.max(TS).alias("anchor"))


def recency(events: DataFrame, key: str = KEY) -> DataFrame:
    """Seconds from each user's last timestamp to the latest timestamp of the log.

    The anchor is a one-row aggregate with map-side partial maxima, attached
    with a broadcast cross join; no unpartitioned window is used.
    """
    per_user = events.groupBy(key).agg(F.max(TS).alias("last_seen"))
    anchor = F.broadcast(latest_time(events))
    return per_user.crossJoin(anchor).select(
        key,
        "last_seen",
        F.coalesce(seconds_between(F.col("last_seen"), F.col("anchor")), F.lit(0.0)).alias(
            "recency_gap"
        ),
    )


def time_of_day(events: DataFrame, key: str = KEY) -> DataFrame:
    """Morning / afternoon / evening / night flags from the hour of the first timestamp."""
    first = events.groupBy(key).agg(F.min(TS).alias("t0"))
    return first.select(key, *time_of_day_columns(F.hour("t0")))


def time_of_day_columns(h: Column) -> list[Column]:
    def flag(cond):
        return F.coalesce(cond.cast("int"), F.lit(0))

    return [
        flag((h >= 6) & (h < 12)).alias("tod_morning"),
        flag((h >= 12) & (h < 18)).alias("tod_afternoon"),
        flag((h >= 18) & (h < 22)).alias("tod_evening"),
        flag((h >= 22) | (h < 6)).alias("tod_night"),
    ]


def intent_ratios(
    events: DataFrame, messaging_actions: Sequence[str], key: str = KEY
) -> DataFrame:
    """Shares of a user's rows that are searches, booking steps or messages."""
    total = F.count(F.lit(1))
    return events.groupBy(key).agg(
        total.alias("total"),
        (F.count_if(F.col("action").isin(SEARCH_ACTIONS)) / total).alias("search_ratio"),
        (F.count_if(F.col("action_detail").isin(BOOKING_DETAILS)) / total).alias("booking_ratio"),
        (F.count_if(F.col("action").isin(list(messaging_actions))) / total).alias(
            "messaging_ratio"
        ),
    )


def action_documents(events: DataFrame, key: str = KEY) -> DataFrame:
    """Each user's actions in event order joined by single spaces.

    Pieces are built per (user, hour) and joined per user in chunk order, so
    the ordering work of a hot user is spread over many tasks.
    """
    chunked = events.select(
        key, order_chunk().alias("_chunk"), event_order().alias("_ord"), "action"
    )
    pieces = chunked.groupBy(key, "_chunk").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_ord", "action"))), lambda s: s["action"]
            ),
            " ",
        ).alias("_doc"),
        F.count(F.lit(1)).alias("_n"),
    )
    return pieces.groupBy(key).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_chunk", "_doc"))), lambda s: s["_doc"]
            ),
            " ",
        ).alias("document"),
        F.sum("_n").cast("long").alias("terms"),
    )


def action_tfidf(events: DataFrame, key: str = KEY) -> DataFrame:
    """Term frequency, document frequency and ln((N + 1) / (df + 1)) of actions."""
    tf = events.groupBy(key, F.col("action").alias("term")).agg(F.count(F.lit(1)).alias("tf"))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = F.broadcast(tf.agg(F.count_distinct(key).alias("n_docs")))
    idf = df_.crossJoin(n_docs).select(
        "term", "df", F.log((F.col("n_docs") + 1) / (F.col("df") + 1)).alias("idf")
    )
    return tf.join(idf, "term").select(
        key, "term", "tf", "df", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def secs_quantiles_approx(
    events: DataFrame, key: str = KEY, accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles of secs_elapsed per user (relative rank error 1/accuracy)."""
    q = F.percentile_approx("secs_elapsed", [0.25, 0.5, 0.75], accuracy)
    return (
        events.filter(F.col("secs_elapsed").isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(key, "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def action_totals(events: DataFrame, key: str = KEY) -> DataFrame:
    """Serving profile: non-null actions and total seconds per user."""
    return events.groupBy(key).agg(
        F.count("action").alias("total_actions"),
        F.coalesce(F.sum("secs_elapsed"), F.lit(0.0)).alias("total_time"),
    )


def common_profile(events: DataFrame, research: bool = False, key: str = KEY) -> DataFrame:
    """Top-5 preset profile (nine columns) or, with ``research``, the 16-column research profile.

    Modes break ties by the smallest value.  Distinct counts and modes come
    from the value-count table; second statistics from a row aggregate; the two
    per-user results are joined on the user key.
    """
    dims = {
        "action": F.col("action"),
        "device": F.col("device_type"),
        "type": F.col("action_type"),
    }
    if research:
        dims["detail"] = F.col("action_detail")
    vc = value_counts(events, dims, key=key)
    cats = [
        distinct_of("action").alias("unique_actions"),
        distinct_of("device").alias("unique_devices"),
        mode_smallest("action").alias("most_common_action"),
        mode_smallest("device").alias("most_common_device"),
        mode_smallest("type").alias("most_common_type"),
    ]
    if research:
        cats += [
            distinct_of("type").alias("unique_types"),
            distinct_of("detail").alias("unique_details"),
        ]
    per_value = vc.groupBy(key).agg(*cats)
    secs = F.col("secs_elapsed")
    stats = [
        F.count(F.lit(1)).alias("session_count"),
        F.sum(secs).alias("total_secs"),
        F.avg(secs).alias("mean_secs"),
        F.max(secs).alias("max_secs"),
    ]
    if research:
        stats += [
            F.median(secs).alias("median_secs"),
            F.coalesce(F.stddev_samp(secs), F.lit(0.0)).alias("std_secs"),
            F.count_if(F.col("action_detail").isin(BOOKING_DETAILS)).alias("booking_intent_count"),
            F.count_if(F.col("action").isin(SEARCH_ACTIONS)).alias("search_count"),
            F.count_if(F.col("action").isin(REVIEW_ACTIONS)).alias("review_count"),
        ]
    per_row = events.groupBy(key).agg(*stats)
    out = per_row.join(per_value, key)
    if research:
        order = [
            "session_count", "total_secs", "mean_secs", "median_secs", "max_secs", "std_secs",
            "unique_actions", "unique_devices", "unique_types", "unique_details",
            "booking_intent_count", "search_count", "review_count",
            "most_common_action", "most_common_device", "most_common_type",
        ]
    else:
        order = [
            "session_count", "total_secs", "mean_secs", "max_secs", "unique_actions",
            "unique_devices", "most_common_action", "most_common_device", "most_common_type",
        ]
    return out.select(key, *order)


def full_profile(events: DataFrame, key: str = KEY, high_activity: int = 50) -> DataFrame:
    """The 25-feature profile of the modular pipeline (preset P).

    Expects events already cleaned (fills and repeat removal).  One value-count
    table feeds counts, modes (first-seen ties), first/last action and entropy;
    time bounds ride along on the action rows.  The recency anchor is the
    latest time over all events, the anonymous pseudo-user included.

    A log may lack columns.  Without times, events are in file order, both
    session bounds are ``Unknown``, and spans, gaps, daily counts and time-of-day
    flags are 0.  Without devices, the most used one is ``Unknown``.  Features
    that only count or add up a column that is not there are left out.
    """
    timed, given = TS in events.columns, set(events.columns)
    events = with_time(events)
    secs = F.col("secs_elapsed") if "secs_elapsed" in given else F.lit(0.0)
    o = event_order(TS, SEQ)
    arr = F.array(
        F.struct(F.lit("action").alias("dim"), F.col("action").alias("value")),
        F.struct(F.lit("type").alias("dim"), text_or_unknown(events, "action_type").alias("value")),
        F.struct(F.lit("device").alias("dim"), text_or_unknown(events, "device_type").alias("value")),
    )
    exploded = events.select(key, o.alias("ord"), F.col(TS).alias("ts"), secs.alias("secs"), F.inline(arr))
    is_a = F.col("dim") == "action"
    vc = exploded.groupBy(key, "dim", "value").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min("ord").alias("first_ord"),
        F.max("ord").alias("last_ord"),
        F.count(F.when(is_a, F.col("ts"))).alias("k"),
        F.min(F.when(is_a, F.col("ts"))).alias("t0"),
        F.max(F.when(is_a, F.col("ts"))).alias("t1"),
        F.sum(F.when(is_a, F.col("secs"))).alias("secs_sum"),
    )
    per_user = vc.groupBy(key).agg(
        total_of("action").alias("n"),
        distinct_of("action", non_null=False).alias("unique_actions"),
        distinct_of("type", non_null=False).alias("unique_action_types"),
        distinct_of("device", non_null=False).alias("unique_devices"),
        mode_first_seen("action").alias("top_action"),
        first_value("action").alias("first_action"),
        last_value("action").alias("last_action"),
        mode_first_seen("device").alias("most_used_device"),
        F.sum("k").alias("k"),
        F.min("t0").alias("session_start"),
        F.max("t1").alias("session_end"),
        F.sum("secs_sum").alias("total_secs_elapsed"),
        entropy_of("action").alias("action_entropy"),
    )
    anchor = F.broadcast(latest_time(events))
    d = per_user.crossJoin(anchor)
    span = span_rate_columns(high_activity)
    duration = span[2]
    bounds = ["session_start", "session_end"]
    counted = {
        "action_type": ["unique_action_types"],
        "device_type": ["unique_devices", "device_diversity_ratio"],
        "secs_elapsed": ["total_secs_elapsed", "avg_secs_elapsed"],
    }
    return d.select(
        key,
        F.col("n").alias("total_actions"),
        "unique_actions",
        "unique_action_types",
        "unique_devices",
        "top_action",
        "first_action",
        "last_action",
        "most_used_device",
        *(bounds if timed else [F.lit("Unknown").alias(b) for b in bounds]),
        duration,
        span[3],
        F.coalesce(seconds_between(F.col("session_end"), F.col("anchor")), F.lit(0.0)).alias(
            "recency_gap"
        ),
        span[4],
        *time_of_day_columns(F.hour("session_start")),
        F.col("total_secs_elapsed"),
        (F.col("total_secs_elapsed") / F.col("n")).alias("avg_secs_elapsed"),
        "action_entropy",
        span[5],
        span[6],
        span[7],
        span[8],
    ).drop(*(f for column, features in counted.items() if column not in given for f in features))


def share_within_key(events: DataFrame, col: str, key: str = KEY) -> DataFrame:
    """Each value's share of its key's events, from per-(key, value) counts.

    The per-key total comes from a grouped aggregate joined back, not from a
    window over the key, so a hot key is not gathered in one task.
    """
    counts = events.groupBy(key, col).agg(F.count(F.lit(1)).alias("cnt"))
    totals = counts.groupBy(key).agg(F.sum("cnt").alias("_total"))
    return counts.join(totals, key).select(key, col, "cnt", (F.col("cnt") / F.col("_total")).alias("share"))
