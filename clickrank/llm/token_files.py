"""Flat binary files of token ids in document order, for memory-mapped reading.

Each part holds three files of plain little-endian integers: the ids of its
documents one after the other (unsigned 16 or 32 bits), the documents' 64-bit
offsets in them (one more than documents), and the 64-bit document ids.  A
Parquet manifest lists the parts.  A part's base, the number of tokens in all
parts before it, is the prefix sum of their sizes.

Every task attempt writes files of its own, and only those of the attempt that
Spark accepted are in the manifest.  So a lost or repeated task harms nothing.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.llm.library_tokens import tokenizer_of
from clickrank.llm.parts import text_slices

NO_ID = np.iinfo(np.int64).min  # stands for a null document id
_MANIFEST = "part int, tokens_file string, offsets_file string, ids_file string, n_docs long, n_tokens long, token_bytes int"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str, id_col: str = "doc_id") -> None:
    """Tokenise every text, append ``end_id``, and write all in ascending order of the integer ``id_col``.

    ``path`` is a new folder on storage that driver and executors share.  A
    null text counts as empty.  Null ids come first; rows with one id stay
    together in any order.  An empty table gives a manifest without documents.
    """
    width = "<u2" if max(tokenizer_of(tokenizer).size, end_id + 1) <= 1 << 16 else "<u4"
    folder = f"{path}/parts"
    system, at = _open(folder)
    system.create_dir(at, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer_of(tokenizer).encode
        part = TaskContext.get().partitionId()
        system, at = _open(folder)
        name = f"{at}/{part:06d}-{uuid.uuid4().hex}"
        files = [f"{name}.{kind}" for kind in ("tokens", "offsets", "ids")]
        sizes, doc_ids = [np.zeros(1, np.int64)], []
        with system.open_output_stream(files[0]) as out:
            for batch in batches:
                doc_ids.append(batch.column(0).cast(pa.int64()).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False))
                for _, texts in text_slices(batch.column(1)):
                    ids, bounds = encode(texts.fill_null(""))
                    out.write(np.insert(ids, bounds[1:], end_id).astype(width).tobytes())
                    sizes.append(np.diff(bounds) + 1)
        offsets = np.cumsum(np.concatenate(sizes))
        for file, values in ((files[1], offsets), (files[2], np.concatenate([np.zeros(0, np.int64), *doc_ids]))):
            with system.open_output_stream(file) as out:
                out.write(values.astype("<i8").tobytes())
        row = [part, *(f.rpartition("/")[2] for f in files), len(offsets) - 1, int(offsets[-1]), int(width[-1])]
        yield pa.record_batch([[v] for v in row], schema=manifest)

    kinds = [pa.int32(), *[pa.string()] * 3, pa.int64(), pa.int64(), pa.int32()]
    manifest = pa.schema([(c.split()[0], kind) for c, kind in zip(_MANIFEST.split(", "), kinds)])
    (
        docs.select(id_col, F.col("text").cast("string"))
        .repartitionByRange(F.col(id_col).asc_nulls_first())
        .sortWithinPartitions(F.col(id_col).asc_nulls_first())
        .mapInArrow(run, _MANIFEST)
        .write.parquet(f"{path}/manifest")
    )


def _read(file: str) -> pa.Buffer:
    """The file's bytes: mapped into memory from a mounted folder, else fetched."""
    system, at = _open(file)
    if isinstance(system, fs.LocalFileSystem):
        with pa.memory_map(at) as f:
            return f.read_buffer()
    with system.open_input_file(at) as f:
        return f.read_buffer()


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and,
    with ``with_ids``, ``ids`` array<long>."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            offsets, doc_ids = (np.frombuffer(_read(f"{path}/parts/{row[f]}"), "<i8") for f in ("offsets_file", "ids_file"))
            tokens = np.frombuffer(_read(f"{path}/parts/{row['tokens_file']}"), f"<u{row['token_bytes']}")
            for a in range(0, len(doc_ids), 2_000):
                at = offsets[a : a + 2_001]
                some = doc_ids[a : a + 2_000]
                out = [
                    pa.array(some, pa.int64(), mask=some == NO_ID),
                    pa.array(row["base"] + at[:-1], pa.int64()),
                    pa.array(np.diff(at), pa.int64()),
                    pa.array([zlib.crc32(tokens[i:j].astype("<u4").tobytes()) for i, j in zip(at, at[1:])], pa.int64()),
                ]
                if with_ids:
                    values = pa.array(tokens[at[0] : at[-1]].astype(np.int64))
                    out.append(pa.ListArray.from_arrays(pa.array(at - at[0], pa.int32()), values))
                yield pa.record_batch(out, names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    parts = spark.read.parquet(f"{path}/manifest")
    # One row per part: the only window over all of them is this small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return based.repartition("part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    )
