"""Fitted encoders: ordinal vocabularies, frequency maps, train+test codes,
target index, population-deviation scaling and one-hot indicators.

Each encoder learns a small state table with Spark (a vocabulary or a map
from value to number), stores it, and applies it with a join.  Spark knows the
stored table's size and broadcasts it only if it is small enough.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder as IndexEncoder
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.sources.tables import stored


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value) rows for the given columns, values as text."""
    return df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]
            )
        )
    )


def vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sorted distinct values per column with 0-based codes (code-point order).

    The window is partitioned by column and runs over distinct values only.
    """
    distinct = _long_values(df, cols).filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_codes(
    df: DataFrame, state: DataFrame, cols: Sequence[str], unseen: int | None = -1
) -> DataFrame:
    """Replace each column by its code; values absent from the state get ``unseen``."""
    out = df
    for c in cols:
        if c not in out.columns:
            continue
        lk = state.filter(F.col("column") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__c_{c}")
        )
        out = out.join(lk, out[c].cast("string") == F.col(f"__v_{c}"), "left")
        code = F.col(f"__c_{c}")
        if unseen is not None:
            code = F.coalesce(code, F.lit(unseen))
        out = out.withColumn(c, code.cast("int")).drop(f"__v_{c}", f"__c_{c}")
    return out


class _Fitted:
    """Common save/load of a state table plus JSON parameters."""

    state: DataFrame | None = None

    def _params(self) -> dict:
        return {}

    def _require(self):
        if self.state is None:
            raise RuntimeError(f"{type(self).__name__}: transform called before fit")

    def save(self, path: str) -> None:
        self._require()
        self.state.write.parquet(f"{path}/state")
        spark = self.state.sparkSession
        spark.createDataFrame([(json.dumps(self._params()),)], "params string").coalesce(1).write.text(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        obj = cls(**json.loads(spark.read.text(f"{path}/params").first()[0]))
        obj.state = spark.read.parquet(f"{path}/state")
        return obj


class OrdinalEncoder(_Fitted):
    """Code each column by its position in the sorted training vocabulary; unseen gives -1.

    Columns absent at transform time are skipped.
    """

    def __init__(self, cols: Sequence[str], unseen: int = -1):
        self.cols = list(cols)
        self.unseen = unseen

    def _params(self):
        return {"cols": self.cols, "unseen": self.unseen}

    def fit(self, df: DataFrame) -> OrdinalEncoder:
        self.state = stored(vocabulary(df, [c for c in self.cols if c in df.columns]), "vocabulary")
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        self._require()
        return apply_codes(df, self.state, self.cols, self.unseen)


class FrequencyEncoder(_Fitted):
    """Encode each column by the share of training rows having the value; unseen gives 0."""

    def __init__(self, cols: Sequence[str], suffix: str = "_freq", replace: bool = True):
        self.cols = list(cols)
        self.suffix = suffix
        self.replace = replace

    def _params(self):
        return {"cols": self.cols, "suffix": self.suffix, "replace": self.replace}

    def fit(self, df: DataFrame) -> FrequencyEncoder:
        counts = _long_values(df, self.cols).groupBy("column", "value").agg(
            F.count(F.lit(1)).alias("n")
        )
        total = F.broadcast(df.agg(F.count(F.lit(1)).alias("_t")))
        shares = counts.crossJoin(total).select("column", "value", (F.col("n") / F.col("_t")).alias("code"))
        self.state = stored(shares, "frequencies")
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        self._require()
        out = df
        for c in self.cols:
            if c not in out.columns:
                continue
            lk = self.state.filter(F.col("column") == c).select(
                F.col("value").alias("__v"), F.col("code").alias("__f")
            )
            out = out.join(lk, out[c].cast("string") == F.col("__v"), "left")
            target = c if self.replace else f"{c}{self.suffix}"
            out = out.withColumn(target, F.coalesce(F.col("__f"), F.lit(0.0))).drop("__v", "__f")
        return out


class StandardScaler(_Fitted):
    """(x - mean) / population stddev per column; a constant column divides by 1."""

    def __init__(self, cols: Sequence[str], suffix: str = "_scaled"):
        self.cols = list(cols)
        self.suffix = suffix

    def _params(self):
        return {"cols": self.cols, "suffix": self.suffix}

    def fit(self, df: DataFrame) -> StandardScaler:
        aggs = []
        for c in self.cols:
            aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
        self.state = stored(df.agg(*aggs), "means")
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        self._require()
        out = df.crossJoin(F.broadcast(self.state))
        new = {}
        for c in self.cols:
            sd = F.col(f"{c}__std")
            sd = F.when((sd.isNull()) | (sd == 0), F.lit(1.0)).otherwise(sd)
            new[f"{c}{self.suffix}"] = (F.col(c) - F.col(f"{c}__mean")) / sd
        return out.withColumns(new).drop(*[x for c in self.cols for x in (f"{c}__mean", f"{c}__std")])


class OneHotEncoder(_Fitted):
    """Indicators of each column's training values, in sorted order; unseen values give all zeros.

    ``vectors`` adds them as one sparse vector, whatever the number of values.
    ``indicator_columns`` names one column per value, for tables of few values.
    """

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)
        self._names: dict[str, list[str]] | None = None

    def _params(self):
        return {"cols": self.cols}

    def fit(self, df: DataFrame) -> OneHotEncoder:
        self.state = stored(vocabulary(df, self.cols), "vocabulary")
        self._names = None
        return self

    def vectors(self, df: DataFrame, out: str = "onehot") -> DataFrame:
        """Add ``out``, a sparse vector with one place per training value of each column in turn."""
        self._require()
        sizes = {r["column"]: r["n"] for r in self.state.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
        kept = df.withColumns({f"_code_{c}": F.col(c) for c in self.cols})
        state = self.state.withColumn("column", F.concat(F.lit("_code_"), "column"))
        coded = apply_codes(kept, state, [f"_code_{c}" for c in self.cols], unseen=None)
        parts = []
        for c in self.cols:
            n = sizes.get(c, 0)
            # one more code than values stands for unseen ones; the last code has no place of its own
            meta = {"ml_attr": {"type": "nominal", "num_vals": n + 1}}
            coded = coded.withColumn(f"_code_{c}", F.coalesce(f"_code_{c}", F.lit(n)).cast("double").alias(f"_code_{c}", metadata=meta))
            parts.append(f"_hot_{c}")
        encoder = IndexEncoder(inputCols=[f"_code_{c}" for c in self.cols], outputCols=parts, dropLast=True)
        hot = encoder.fit(coded).transform(coded)
        return VectorAssembler(inputCols=parts, outputCol=out).transform(hot).drop(*parts, *(f"_code_{c}" for c in self.cols))

    def vocabulary(self) -> dict[str, list[str]]:
        """The training values of every column, brought to the driver to name columns by them."""
        self._require()
        if self._names is None:
            self._names = {c: [] for c in self.cols}
            for r in self.state.orderBy("column", "code").collect():
                self._names[r["column"]].append(r["value"])
        return self._names

    def output_names(self) -> list[str]:
        return [f"{c}={v}" for c, values in self.vocabulary().items() for v in values]

    def indicator_columns(self) -> list:
        return [
            F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("double"), F.lit(0.0)).alias(f"{c}={v}")
            for c, values in self.vocabulary().items()
            for v in values
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select("*", *self.indicator_columns())


def index_labels(df: DataFrame, col: str) -> DataFrame:
    """Sorted class list of ``col`` with 0-based indices: (label, label_index)."""
    return (
        df.select(F.col(col).alias("label"))
        .filter(F.col("label").isNotNull())
        .distinct()
        .withColumn("label_index", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))
    )
