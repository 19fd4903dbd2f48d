"""Readers for the domain tables.

Each table lives at ``{data_dir}/{name}.parquet``.  Readers return lazy
DataFrames; callers select the columns they need so that Catalyst prunes the
Parquet scan and pushes filters into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.functions.vocab import NULL_TOKENS
from clickrank.session import work_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def require_schema(df: DataFrame, required: Sequence[str], name: str = "input") -> DataFrame:
    """Fail on an empty input, then on missing required columns; return the input.

    ``isEmpty`` reads at most one row, so the check stays cheap at any size.
    """
    if df.isEmpty():
        raise ValueError(f"{name} is empty")
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks required columns: {missing}")
    return df


def null_missing_tokens(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Turn exact missing-value tokens in text columns, and NaN in floating columns, into nulls."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(~c.isin(list(tokens)), c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name))
    return df.select(*out)


def read_users(
    spark: SparkSession,
    data_dir: str,
    name: str = "train_users",
    required: Sequence[str] = ("id", "age", "gender"),
) -> DataFrame:
    """Users with missing-value tokens as nulls, after the non-empty and column checks."""
    df = require_schema(read_table(spark, data_dir, name), required, name)
    return null_missing_tokens(df)


def read_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A lookup table with surrounding white space removed from column names."""
    df = read_table(spark, data_dir, name)
    return df.toDF(*[c.strip() for c in df.columns])


# Types of the numeric and time columns in exported CSV files; all others are text.
CSV_TYPES = {
    "age": "double",
    "secs_elapsed": "double",
    "seq": "bigint",
    "signup_flow": "int",
    "timestamp": "timestamp_ntz",
    "timestamp_first_active": "bigint",
}


def _scan_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None, required: Sequence[str], name: str) -> DataFrame:
    """Header CSV files whose columns are named alike; text arrives as it is, quotes inside it doubled."""
    paths = [path] if isinstance(path, str) else list(path)
    options = {"header": True, "escape": '"'}
    if schema is None:
        columns = spark.read.options(**options).csv(paths).columns
        if not columns:
            raise ValueError(f"{name} is empty")
        schema = ", ".join(f"`{c}` {CSV_TYPES.get(c, 'string')}" for c in columns)
    # without an enforced schema, a file whose header differs is an error, not a shifted table
    df = spark.read.schema(schema).options(**options, enforceSchema=False).csv(paths)
    return require_schema(df, required, name) if required else df


def read_csv_table(
    spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None, required: Sequence[str] = (), name: str = "CSV input"
) -> DataFrame:
    """A header CSV; missing-value tokens read as nulls.

    Without a schema the header names the columns and ``CSV_TYPES`` their types.
    With ``required`` columns, a file without rows or without one of them is an error.
    """
    return null_missing_tokens(_scan_csv(spark, path, schema, required, name))


def stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path a file stream can read for table ``name``.

    A table stored as a folder of files is read as that folder.  A table
    stored as a single file is matched by a one-file glob pattern, because
    file streams list a folder or a pattern, never a bare file.
    """
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return path
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_events_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    seq: str = "seq",
    required: Sequence[str] = (),
) -> DataFrame:
    """A click log in one or more header CSV files, with ``seq``: each row's place in the whole log, from 0.

    Files follow each other by name, and rows by line, however the log was cut.
    Spark reads a large file in several splits, each in one task.  The log is
    stored as Parquet with every row's split and its place there; a split then
    starts after the rows of all splits before it.
    """
    lines = _scan_csv(spark, path, schema, required, "click log")
    place = {"_file": F.col("_metadata.file_path"), "_from": F.col("_metadata.file_block_start"), "_line": F.monotonically_increasing_id()}
    stored_at = work_path(spark, "click-log")
    null_missing_tokens(lines.select("*", *(c.alias(n) for n, c in place.items()))).write.parquet(stored_at)
    stored = spark.read.parquet(stored_at)
    # one row per split: the only window over all of them is this small
    before = F.sum("_rows").over(Window.orderBy("_file", "_from").rowsBetween(Window.unboundedPreceding, -1))
    starts = (
        stored.groupBy("_file", "_from").agg(F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .select("_file", "_from", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    return stored.join(starts, ["_file", "_from"]).select(*lines.columns, (F.col("_line") + F.col("_shift")).alias(seq))


def write_features(df: DataFrame, path: str, fmt: str = "parquet", key: str | None = "id") -> None:
    """Write a feature table; CSV gets a header.  With ``key`` the output is
    range-partitioned and sorted by it (text order, so "10" precedes "2")."""
    out = df
    if key is not None:
        out = out.repartitionByRange(key).sortWithinPartitions(key)
    writer = out.write
    if fmt == "csv":
        writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    else:
        writer.format(fmt).save(path)


def read_features(spark: SparkSession, path: str, fmt: str = "parquet", label: str | None = None) -> DataFrame:
    """Read a feature table back; with ``label`` the table must carry it."""
    reader = spark.read.option("header", True).option("inferSchema", True) if fmt == "csv" else spark.read
    df = reader.format(fmt).load(path)
    if label is not None:
        require_schema(df, [label], path)
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written to a new place in the working folder and read back: computed
    once, safe when executors are lost, and of a size that Spark knows."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop sees them."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def table_version(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Sizes and times of the tables' files, as text that changes when a table does."""
    out = []
    for name in names:
        p, fs = hadoop_path(spark, table_path(data_dir, name))
        out.append(f"{name} {fs.getContentSummary(p).getLength()} {fs.getFileStatus(p).getModificationTime()}")
    return "; ".join(out)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(st.getPath()) for st in fs.listStatus(p) if st.isDirectory()]
