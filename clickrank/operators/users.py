"""User-table features: ages, calendar parts, categorical fills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.functions.columns import (
    fill_text,
    kept_in_range,
    right_closed_bucket,
    strict_date,
    weekday_monday0,
)
from clickrank.functions.vocab import AS_OF_DATE


def fit_median(df: DataFrame, col: str, lo: float, hi: float) -> float | None:
    """Exact median (mean of the two middle values for an even count) of the
    values of ``col`` kept within [lo, hi].  Returns one number: fitted state."""
    row = df.agg(F.median(kept_in_range(F.col(col), lo, hi)).alias("m")).first()
    return None if row is None else row["m"]


def impute_range(df: DataFrame, col: str, lo: float, hi: float, fill: float | None) -> DataFrame:
    """Values outside [lo, hi], NaN and nulls become ``fill``."""
    return df.withColumn(
        col, F.coalesce(kept_in_range(F.col(col), lo, hi), F.lit(fill).cast("double"))
    )


def missing_flag(col: str, lo: float, hi: float) -> Column:
    """1 when the value is null or outside [lo, hi], computed before any imputing."""
    return kept_in_range(F.col(col), lo, hi).isNull().cast("int")


def age_band(col: str, edges: Sequence[float]) -> Column:
    return right_closed_bucket(F.col(col), edges)


def date_part_columns(
    date: Column, prefix: str, defaults: tuple[int, int, int, int, int] | None
) -> list[Column]:
    """Year, month, day, weekday (Monday = 0) and quarter of a date.

    ``defaults`` replace the parts of a missing date, in that order.
    """
    parts = [
        ("year", F.year(date)),
        ("month", F.month(date)),
        ("day", F.dayofmonth(date)),
        ("weekday", weekday_monday0(date)),
        ("quarter", F.quarter(date)),
    ]
    out = []
    for (name, c), d in zip(parts, defaults or (None,) * 5):
        c = c.cast("int")
        if d is not None:
            c = F.coalesce(c, F.lit(d))
        out.append(c.alias(f"{prefix}_{name}"))
    return out


def packed_time_columns(col: str, prefix: str = "tfa") -> list[Column]:
    """Year, month, day and hour sliced from a packed ``yyyyMMddHHmmss`` number."""
    s = F.lpad(F.col(col).cast("string"), 14, "0")
    return [
        F.substring(s, 1, 4).try_cast("int").alias(f"{prefix}_year"),
        F.substring(s, 5, 2).try_cast("int").alias(f"{prefix}_month"),
        F.substring(s, 7, 2).try_cast("int").alias(f"{prefix}_day"),
        F.substring(s, 9, 2).try_cast("int").alias(f"{prefix}_hour"),
    ]


def packed_date(col: str) -> Column:
    """The calendar date of a packed ``yyyyMMddHHmmss`` number, null when invalid."""
    s = F.lpad(F.col(col).cast("string"), 14, "0")
    return F.try_to_date(F.substring(s, 1, 8), "yyyyMMdd")


def days_since(date: Column, as_of: str = AS_OF_DATE) -> Column:
    """Days from ``date`` to ``as_of``, floored at 0; a missing date gives 0."""
    return F.coalesce(
        F.greatest(F.datediff(F.lit(as_of).cast("date"), date), F.lit(0)), F.lit(0)
    ).cast("int")


def fill_user_categories(
    df: DataFrame, cols: Sequence[str], value: str = "Unknown", tokens: Sequence[str] = ("-unknown-",)
) -> DataFrame:
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: fill_text(F.col(c), value, tokens) for c in present})


def account_date(col: str = "date_account_created") -> Column:
    return strict_date(F.col(col))
