"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickrank.functions.vocab import LABELS

# White-space characters stripped from keys: space, tab, line feed, carriage
# return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    ``trim`` with a character set does this without a regular expression per row.
    """
    return F.trim(col_of(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Null for null or empty-after-trimming text."""
    s = strip_ws(c)
    return F.when(s != "", s)


def fill_text(c, value: str, tokens: Sequence[str] = ()) -> Column:
    """Replace null, and any exact token in ``tokens``, with ``value``."""
    c = col_of(c)
    cond = c.isNull()
    if tokens:
        cond = cond | c.isin(list(tokens))
    return F.when(cond, F.lit(value)).otherwise(c)


def nan_to_null(c) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_finite(c) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    c = col_of(c)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def event_order(ts: str = "timestamp", seq: str = "seq") -> Column:
    """Total event order: time ascending with null times last, then file position."""
    return F.struct(
        F.col(ts).isNull().alias("ts_missing"), F.col(ts).alias("ts"), F.col(seq).alias("seq")
    )


def seconds_between(earlier, later) -> Column:
    """Signed difference in seconds, fractions kept, for timestamp_ntz values."""
    return F.timestamp_diff("MICROSECOND", col_of(earlier), col_of(later)) / F.lit(1e6)


def strict_date(c) -> Column:
    """A date written exactly ``yyyy-MM-dd`` that exists on the calendar, else null."""
    c = col_of(c)
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def weekday_monday0(d) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(col_of(d))


def right_closed_bucket(c, edges: Sequence[float]) -> Column:
    """Zero-based index of the right-closed band ``(edges[i], edges[i+1]]``.

    Values at or below the first edge, above the last edge, or null give null.
    """
    c = col_of(c)
    expr = None
    for i in range(len(edges) - 1):
        cond = (c > F.lit(edges[i])) & (c <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def kept_in_range(c, lo: float, hi: float) -> Column:
    """The value when it is a finite number within [lo, hi], else null."""
    c = col_of(c)
    return F.when(is_finite(c) & (c >= F.lit(lo)) & (c <= F.lit(hi)), c)


def literal_map(mapping: dict) -> Column:
    """A constant map column built from a small Python dict."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def label_array(labels: Iterable[str] = LABELS) -> Column:
    return F.array(*[F.lit(x) for x in labels])


def ranked_labels(probs, labels: Sequence[str] = LABELS) -> Column:
    """Array of struct(neg_p, idx, label, p) sorted best first.

    Order is probability descending, ties to the earlier label; sorting is
    row-local, so ranking needs no shuffle.
    """
    probs = col_of(probs)
    lab = label_array(labels)
    zipped = F.transform(
        probs,
        lambda p, i: F.struct(
            (-p).alias("neg_p"), i.alias("idx"), F.element_at(lab, i + 1).alias("label"), p.alias("p")
        ),
    )
    return F.array_sort(zipped)


def top_k_structs(probs, k: int = 5, labels: Sequence[str] = LABELS) -> Column:
    """The k best (label, p) structs in rank order."""
    return F.slice(ranked_labels(probs, labels), 1, k)


def argmax_label(probs, labels: Sequence[str] = LABELS) -> Column:
    """Label of the largest probability, ties to the earlier label."""
    return F.element_at(ranked_labels(probs, labels), 1)["label"]


def true_rank(probs, label, labels: Sequence[str] = LABELS) -> Column:
    """1-based rank of ``label`` among the labels ordered by probability."""
    ranked = F.transform(ranked_labels(probs, labels), lambda s: s["label"])
    return F.array_position(ranked, col_of(label)).cast("int")


def ndcg_gain(rank, k: int = 5) -> Column:
    """1 / log2(rank + 1) for a rank within k, else 0."""
    rank = col_of(rank)
    return F.when((rank >= 1) & (rank <= k), F.lit(1.0) / F.log2(rank + F.lit(1))).otherwise(
        F.lit(0.0)
    )


def round_half_up(c, scale: int) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals); doubles via decimal."""
    return F.round(col_of(c).cast("decimal(38,12)"), scale).cast("double")


def stable_hash_unit(*cols, seed: int = 42) -> Column:
    """A reproducible number in [0, 1) from the seed and the given columns.

    Uses the first 8 hex digits of md5, so the value does not depend on
    partitioning, row order or the engine.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[col_of(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def stable_hash_key(*cols, seed: int = 42) -> Column:
    """A reproducible integer key in [0, 2^32) from the seed and the columns."""
    text = F.concat_ws(":", F.lit(str(seed)), *[col_of(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
