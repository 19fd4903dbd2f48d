"""Pack tokenised documents into sequences of a fixed capacity, with few gaps.

Documents above the capacity are cut.  Pieces above a third of the capacity
are large: at most two fit one sequence, so they are paired greedily, each with
the longest partner that fits.  Smaller pieces then go where they leave the
smallest gap.

Which lengths share a sequence depends only on how many pieces have each
length.  So the plan is made from those counts (one row per length, whatever
the data's size), and Spark gives every piece its place by its rank among the
pieces of its length.  Each task counts its own pieces of a length as it cuts
them, so a rank is that count plus the pieces in the tasks before.  Token ids
stay where they are while the table of these counts is small enough to be sent
to all tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.llm.library_tokens import tokenizer_of
from clickrank.llm.parts import text_slices
from clickrank.session import work_path

PLAN_SCHEMA = "length int, first_rank long, last_rank long, per_sequence int, first_sequence long, offset int"


def cut_documents(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", keep_ids: bool = True
) -> DataFrame:
    """Tokenise every text, append ``end_id``, and cut longer documents into pieces of ``capacity`` tokens.

    Returns per piece ``id_col``, ``piece`` (from 0), ``start`` (the document's
    tokens before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``part`` (the task) and ``nth`` (that task's pieces
    of this length before it) and, with ``keep_ids``, ``ids`` array<int>.  A null
    or empty text is one piece with the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer_of(tokenizer).encode
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                ids, bounds = encode(texts.fill_null(""))
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                at = bounds[row] + start
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=capacity + 1)
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
                nth += seen[length]
                seen += counts
                raw = memoryview(ids.tobytes())
                out = [
                    batch.column(0).slice(first, len(texts)).take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())], pa.int64()),
                    pa.array(np.full(len(row), part, np.int32)),
                    pa.array(nth),
                ]
                if keep_ids:
                    out.append(pa.ListArray.from_arrays(pa.array([*at, len(ids)], pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.record_batch(out, names=names)

    names = [id_col, "piece", "start", "length", "ids_crc32", "part", "nth"] + ["ids"] * keep_ids
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return docs.select(id_col, F.col("text").cast("string")).mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as rows of ``PLAN_SCHEMA``.

    A row says: the pieces of this length with ranks ``first_rank`` to
    ``last_rank`` fill consecutive sequences from ``first_sequence`` on,
    ``per_sequence`` in each, side by side from ``offset`` on.
    """
    left = {length: n for length, n in counts.items() if n}
    rows: list[tuple[int, int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, sequences)
    placed: dict[int, int] = defaultdict(int)
    opened = 0

    def place(length: int, sequences: int, each: int, first: int, gap: int) -> None:
        n = sequences * each
        rows.append((length, placed[length], placed[length] + n - 1, each, first, capacity - gap))
        placed[length] += n
        left[length] -= n

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= capacity - length and left[x] > (x == length)), None)
            if partner == length:
                n, gap = left[length] // 2, capacity - 2 * length
                place(length, n, 2, opened, capacity)
            else:
                n, gap = min(left[length], left[partner] if partner else left[length]), capacity - length
                place(length, n, 1, opened, capacity)
                if partner:
                    place(partner, n, 1, opened, gap)
                    gap -= partner
            free[gap].append((opened, n))
            opened += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            gap = min((g for g, groups in free.items() if g >= length and groups), default=None)
            if gap is None:
                gap, first, n = capacity, opened, -(-left[length] // (capacity // length))
                opened += n
            else:
                first, n = free[gap].pop()
            each = gap // length  # the sequence just used has the smallest gap, so it is filled up first
            full = min(n, left[length] // each)
            if full:
                place(length, full, each, first, gap)
                free[gap - each * length].append((first, full))
            if full < n and left[length]:
                rest = left[length]
                place(length, 1, rest, first + full, gap)
                free[gap - rest * length].append((first + full, 1))
                full += 1
            if full < n:
                free[gap].append((first + full, n - full))
    return rows


def pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``part`` and ``nth`` number the pieces of each length, as :func:`cut_documents`
    does.  ``pieces`` is read more than once, so pass a stored table.  An empty
    table stays empty.
    """
    in_parts = pieces.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in in_parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``capacity`` rows
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie in 1..{capacity}")
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN_SCHEMA).withColumnRenamed("length", "_length")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = in_parts.select("length", "part", F.coalesce(before, F.lit(0)).alias("_base"))
    slot = F.col("_rank") - F.col("first_rank")
    return (
        pieces.join(bases, ["length", "part"])
        .withColumn("_rank", F.col("nth") + F.col("_base"))
        .join(
            F.broadcast(plan),  # its size follows the capacity, not the data
            (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")),
        )
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(slot / F.col("per_sequence")))
        .withColumn("offset", F.col("offset") + (slot % F.col("per_sequence")) * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
        .drop("part", "nth")
    )


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise, cut and pack whole documents; see :func:`cut_documents` and :func:`pack`.

    Pieces are stored in the shared working folder before they are placed, so
    texts are tokenised once and a lost executor costs no more than its tasks.
    """
    path = work_path(spark, "pieces")
    cut_documents(docs, tokenizer, capacity, end_id, id_col, keep_ids).write.parquet(path)
    return pack(spark, spark.read.parquet(path), capacity)
