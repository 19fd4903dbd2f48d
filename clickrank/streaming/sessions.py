"""Per-user action count and total seconds, kept current as the click log arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.functions.columns import strip_ws
from clickrank.session import work_path
from clickrank.sources.tables import path_exists, stream_path


def running_totals(events: DataFrame) -> DataFrame:
    """Streaming aggregate: non-null actions and summed seconds per trimmed user."""
    keyed = (
        events.filter(F.col("user_id").isNotNull())
        .select(strip_ws("user_id").alias("user_id"), "action", "secs_elapsed")
        .filter(F.col("user_id") != "")
    )
    return keyed.groupBy("user_id").agg(
        F.count("action").alias("total_actions"), F.sum("secs_elapsed").alias("total_time")
    )


def run_totals_stream(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> str:
    """Consume every file available under ``source``; returns the updates folder.

    State lives in the checkpoint at ``out_dir/checkpoint``; a stopped query
    restarted with the same folders resumes where it stopped.  Each trigger
    writes the users whose totals changed (update mode) to
    ``out_dir/updates/batch=<id>``.  A batch that already committed is not
    written again, so a replay after a failure adds nothing; readers take each
    user's row from the latest batch.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    updates = f"{out_dir}/updates"

    def write_updates(batch: DataFrame, epoch_id: int) -> None:
        target = f"{updates}/batch={epoch_id}"
        if not path_exists(spark, f"{target}/_SUCCESS"):
            batch.write.mode("append").parquet(target)

    query = (
        running_totals(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return updates


def read_totals(spark: SparkSession, updates: str) -> DataFrame:
    """Current totals: each user's row from the latest batch that updated it."""
    latest = spark.read.parquet(updates).groupBy("user_id").agg(
        F.max_by(F.struct("total_actions", "total_time"), "batch").alias("t")
    )
    return latest.select(
        "user_id", F.col("t.total_actions").alias("total_actions"),
        F.coalesce(F.col("t.total_time"), F.lit(0.0)).alias("total_time"),
    )


def session_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's action count and total seconds after the whole click log has
    streamed through a checkpointed aggregation."""
    out = work_path(spark, "session-totals-stream")
    updates = run_totals_stream(spark, stream_path(spark, data_dir, "sessions"), out)
    return read_totals(spark, updates)
