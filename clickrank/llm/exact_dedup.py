"""Exact duplicates by a stream that remembers every text it has seen.

A streaming query keeps one state row per text digest on disk (RocksDB), never
expiring: how many texts had it, and the smallest document id with the place
of its content.  Rows whose digest was seen before are hits; their full texts
are then compared with the remembered one, so equal digests alone never drop
a document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.session import work_path

#: State on disk, without space allocated ahead for each of many small stores.  A store is closed once its
#: batch is done, so its memory does not stay with the executor.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def store_content(docs: DataFrame, path: str, digest: Callable[[Column], Column] = sha256_hex) -> None:
    """Add documents to the content table that the stream reads.

    ``doc`` holds a document's own columns, whatever their names.  ``place``
    tells rows apart and is what the state remembers of a text.
    """
    text = normalised(F.col("text"))
    stored = docs.select(F.struct("*").alias("doc"), digest(text).alias("digest"), F.expr("uuid()").alias("place"))
    stored.write.mode("append").parquet(path)


def remember(spark: SparkSession, content: str, state: str) -> DataFrame:
    """Bring the state up to date with the content table and return it.

    One row per digest: ``digest``, ``keep`` (the smallest document id, nulls
    last, and its ``place``) and ``copies``.  Called again after more content
    was stored, it reads only the new files.
    """
    before = {name: spark.conf.get(name, None) for name in _STATE}
    for name, value in _STATE.items():
        spark.conf.set(name, value)
    try:
        kind = spark.read.parquet(content).schema
        rows = spark.readStream.schema(kind).parquet(content).select("digest", "doc.doc_id", "place")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place"))
        seen = rows.groupBy("digest").agg(first.alias("keep"), F.count("*").alias("copies"))
        query = (
            seen.writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", state).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        stored = spark.read.format("statestore").load(state)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    keep, copies = stored.schema["value"].dataType.names
    return stored.select("key.digest", F.col("value")[keep].alias("keep"), F.col("value")[copies].alias("copies"))


def _by_full_text(content: DataFrame, digests: DataFrame) -> DataFrame:
    """Groups of the texts whose digest stands for several texts, by the text itself."""
    rows = content.join(digests, "digest").select("place", "digest", "doc.doc_id", normalised(F.col("doc.text")).alias("text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place"))
    groups = rows.groupBy("digest", "text").agg(first.alias("keep"), F.count("*").alias("copies"))
    return rows.join(groups, ["digest", "text"]).select("place", "doc_id", "digest", "keep", "copies")


def find_copies(
    spark: SparkSession, docs: DataFrame, digest: Callable[[Column], Column] = sha256_hex
) -> tuple[DataFrame, DataFrame]:
    """The stored documents, and one decision per row of them.

    Decisions hold ``place``, ``doc_id``, ``digest``, ``keep_id``,
    ``group_size`` and ``kept``.  Texts are equal when identical after white
    space is normalised; null counts as empty.  The row with the smallest
    ``doc_id`` stays, a null one only if its group has no other.  Of rows that
    also share the id, one stays.
    """
    path = work_path(spark, "exact-dedup")
    store_content(docs, f"{path}/content", digest)
    content = spark.read.parquet(f"{path}/content")
    state = remember(spark, f"{path}/content", f"{path}/state")
    decided = content.select("place", "doc.doc_id", "digest").join(state, "digest")

    # Full comparison: texts of hits against the text that the state points at.
    repeated = state.filter("copies > 1").select("digest", F.col("keep.place").alias("first"))
    content.select("digest", "place", "doc.text").join(repeated, "digest").write.parquet(f"{path}/hits")
    hits = spark.read.parquet(f"{path}/hits")
    kept = hits.filter("place = first").select("digest", F.col("text").alias("kept_text"))
    differing = (
        hits.filter("place <> first").join(kept, "digest")
        .filter(normalised(F.col("text")) != normalised(F.col("kept_text")))
        .select("digest").checkpoint().distinct()  # apart from the join, so that Spark can split a crowded digest there
    )
    if not differing.isEmpty():
        decided = decided.join(differing, "digest", "left_anti").select("place", "doc_id", "digest", "keep", "copies")
        decided = decided.union(_by_full_text(content, differing))
    return content, decided.select(
        "place", "doc_id", "digest",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("keep.place") == F.col("place")).alias("kept"),
    )


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that stay, with the columns they came with."""
    content, decided = find_copies(spark, docs)
    return content.join(decided.filter("NOT kept").select("place"), "place", "left_anti").select("doc.*")
