"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Each of the 64 bits gets a vector of ``radius + 1`` bits.  A table for every
nonzero vector v keeps those bits of a fingerprint whose vector has an odd
number of ones in common with v.  For any ``radius`` differing bits there is a
v that has an even number in common with all of their vectors, so the table of
v leaves them out: every pair within the radius meets in some table, for sure.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.components import components
from clickrank.session import work_path


def fingerprint(text: str, words: int = 4, seed: int = 42) -> int:
    """Majority bits of the XXH64 values of all ``words``-word shingles; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lowered.
    """
    w = text.encode().lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 100_000):
        block = hashes[i : i + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long.  A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", words, seed) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def covering_masks(radius: int, free: int = (1 << 64) - 1, turn: int = 0) -> list[int]:
    """One mask per table over the bits of ``free``; ``turn`` deals the vectors out differently."""
    size = 1 << (radius + 1)
    bits = [i for i in range(64) if free >> i & 1]
    vector = {bit: (n * (2 * turn + 1) + turn) % (size - 1) + 1 for n, bit in enumerate(bits)}
    return [sum(1 << i for i in bits if (vector[i] & v).bit_count() % 2) for v in range(1, size)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _tables(rows: DataFrame, masks: list[int]) -> DataFrame:
    """Every row once per mask, with the bits that the mask keeps."""
    entries = [F.struct(F.lit(i).alias("t"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("k")) for i, m in enumerate(masks)]
    return rows.withColumn("_e", F.explode(F.array(*entries))).select(*rows.columns, "_e.t", "_e.k")


def linking_pairs(groups: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group within ``radius`` bits, only as many as join up what such pairs join up.

    ``groups`` is sorted.  Rows are compared with the next one, the second next
    and so on; a pair whose rows are joined already is passed over.
    """
    root = np.arange(len(bits))
    at, step, found = np.arange(len(bits)), 0, []
    while True:
        step += 1
        at = at[at + step < len(bits)]
        at = at[groups[at] == groups[at + step]]
        if not len(at):
            first = np.array([a for a, _ in found], np.int64)
            return first, np.array([b for _, b in found], np.int64)
        near = at[(root[at] != root[at + step]) & (np.bitwise_count(bits[at] ^ bits[at + step]) <= radius)]
        for i in near.tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((i, i + step))
        while len(near) and (root[root] != root).any():
            root = root[root]


def whole_buckets(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of sorted batches, as (bucket number, values) arrays that never cut a bucket of equal first ``keys`` columns."""
    held: list[np.ndarray] = []

    def numbered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:, :keys] != rows[:-1, :keys]).any(axis=1)
        return np.cumsum(new), rows[:, keys:]

    for batch in batches:
        rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        if not len(rows):
            continue
        ended = np.flatnonzero((rows[:, :keys] != rows[-1, :keys]).any(axis=1))
        cut = ended[-1] + 1 if len(ended) else 0
        if cut or (held and (held[-1][-1, :keys] != rows[0, :keys]).any()):
            yield numbered(np.concatenate([*held, rows[:cut]]))
            held = []
        held.append(rows[cut:])
    if held:
        yield numbered(np.concatenate(held))


def _links(entries: DataFrame, keys: list[str], radius: int) -> DataFrame:
    """Links inside each bucket, as few as join up what belongs together (never all pairs)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, values in whole_buckets(batches, len(keys)):
            a, b = linking_pairs(buckets, values[:, 0].astype(np.uint64), radius)
            yield pa.record_batch([pa.array(values[a, 0]), pa.array(values[b, 0])], names=["a", "b"])

    rows = entries.select(*keys, "bits")
    return rows.repartition(*keys).sortWithinPartitions(*keys, "bits").mapInArrow(run, "a long, b long")


def link_fingerprints(distinct: DataFrame, radius: int = 4, large: int = 5_000) -> DataFrame:
    """Links (a, b) that join up all distinct ``bits`` within ``radius`` of each other.

    A bucket of more than ``large`` fingerprints is dealt out again by a second
    set of tables over the bits that the first one left out.  Fingerprints that
    still meet then share about three quarters of their bits, which bounds the
    bucket for good, and no pair within the radius is missed.
    """
    masks = covering_masks(radius)
    entries = _tables(distinct, masks)
    sizes = entries.groupBy("t", "k").count().filter(F.col("count") > large).select("t", "k").checkpoint()
    if sizes.isEmpty():
        return _links(entries, ["t", "k"], radius)
    out = _links(entries.join(sizes, ["t", "k"], "left_anti"), ["t", "k"], radius)
    crowded = entries.join(sizes, ["t", "k"]).withColumnsRenamed({"t": "t1", "k": "k1"})
    for t in [r["t"] for r in sizes.select("t").distinct().collect()]:  # one per table at most
        inner = covering_masks(radius, ~masks[t] & (1 << 64) - 1, turn=1)
        rows = _tables(crowded.filter(F.col("t1") == t), inner)
        out = out.union(_links(rows, ["t1", "k1", "t", "k"], radius))
    return out


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 4, radius: int = 4, large: int = 5_000) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; the component is named by the smallest ``doc_id`` that links lead to.
    Equal fingerprints are one node, so copies cost nothing.  Texts without
    words have fingerprint zero and are linked like any other.  Rows with a null
    ``doc_id`` are linked too but never name a component; repeated rows come back
    as often as they came in.
    """
    path = work_path(spark, "fingerprints")
    fingerprints(docs, words).write.parquet(path)
    found = spark.read.parquet(path)
    nodes = found.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = components(spark, link_fingerprints(nodes.select("bits"), radius, large))
    rooted = nodes.join(roots, nodes.bits == roots.node, "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (
        found.join(rooted.join(names, "root").select("bits", "component_id"), "bits")
        .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """One document of each component: the one with the smallest ``doc_id``.  Rows with a null id stay."""
    found = near_duplicates(spark, docs, words, radius)
    return docs.join(found.filter("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
