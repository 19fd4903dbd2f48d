"""Drop lines that repeat an earlier line up to a changed word or a few edits, across all documents.

Lines of eight words or more are compared word by word, so a changed word is one
edit however long it is; longer lines may differ in more words.  Shorter lines
are compared by characters.

A line of length n is split into ``edits + 1`` segments.  A line within
``edits`` edits of it holds at least one of the segments unchanged, shifted by
at most ``edits``.  So every distinct line is indexed by its segments and looked
up by its own parts at those places, for each length in reach.  Candidates
are verified by a bit-parallel edit distance that gives up beyond the threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.components import components
from clickrank.llm.simhash import linking_pairs, whole_buckets
from clickrank.session import work_path

#: In a line of fewer words, one word is too much of what it says.
FEWEST_WORDS = 8


def within_edits(a: Sequence[str], b: Sequence[str], most: int) -> bool:
    """Whether the edit distance of two strings or lists of words is at most ``most``.

    Only cells within ``most`` of the table's diagonal matter.  ``reach[e]`` has
    one bit per diagonal of that band, set where the current row's cell can be
    reached with ``e`` edits; a row costs a few operations on these bits.
    """
    end = len(b) - len(a) + most
    if not 0 <= end <= 2 * most:
        return False
    band = (1 << 2 * most + 1) - 1
    reach = [((2 << e) - 1) << most for e in range(most + 1)]
    padded = [None] * most + [*b] + [None] * (2 * most + 1 + len(a))
    for i, char in enumerate(a):
        same = sum(1 << d for d, other in enumerate(padded[i : i + 2 * most + 1]) if other == char)
        new = [reach[0] & same]
        for e in range(1, most + 1):
            # keep both, replace, leave out a's character, or take in one of b
            new.append(band & (reach[e] & same | reach[e - 1] | reach[e - 1] >> 1 | new[e - 1] << 1))
        reach = new
        if not reach[most]:
            return False
    return bool(reach[most] >> end & 1)


def word_edits(words: int) -> int:
    """Words that may differ in a line of so many: one, and one more for each doubling from 128 words on."""
    return max(1, words.bit_length() - 6)


def alike(a: str, b: str, edits: int) -> bool:
    """Whether the lines are within ``edits`` characters, or within ``word_edits`` words that hold at most a third of the line."""
    x, y = a.split(), b.split()
    fewest = min(len(x), len(y))
    if fewest >= FEWEST_WORDS and within_edits(x, y, word_edits(fewest)):
        changed = max(sum(map(len, (Counter(p) - Counter(q)).elements())) for p, q in ((x, y), (y, x)))
        if 3 * changed <= max(len(a), len(b)):
            return True
    return within_edits(a, b, edits)


def _segments(length: int, parts: int) -> list[tuple[int, int]]:
    """Start and length of each of ``parts`` nearly equal segments."""
    short, longer = divmod(length, parts)
    sizes = [short] * (parts - longer) + [short + 1] * longer
    return [(sum(sizes[:i]), n) for i, n in enumerate(sizes)]


def _places(length: int, other: int, edits: int) -> Iterator[tuple[str, int, int]]:
    """Prefix, start and end of each part of a line of this length that may be a segment of one of length ``other``."""
    for i, (start, size) in enumerate(_segments(other, edits + 1)):
        for at in range(max(0, start - edits), min(length - size, start + edits) + 1):
            # At most i edits lie before the segment, and at most the rest after it.
            if abs(at - start) <= i and abs(at - start - (length - other)) <= edits - i:
                yield f"{other} {i} ", at, at + size


@lru_cache(1024)
def _key_places(length: int, edits: int) -> list[tuple[str, int, int]]:
    """Prefix, start and end of each key's substring in a line of this length."""
    return [p for other in range(length - edits, length + 1) for p in _places(length, other, edits)]


@lru_cache(1024)
def _word_places(length: int, edits: int) -> list[tuple[str, int, int, int]]:
    """Prefix, start and end of each key's words in a line of so many words, and the signature bits that may differ.

    One edited character changes a word, or cuts or joins words at one place,
    which leaves all segments of the line with fewer words but one.  Several may
    cut here and join there, so each counts as two edited words.
    """
    reach = lambda words: max(word_edits(words), 2 * edits if edits > 1 else 1)
    others = [n for n in range(max(FEWEST_WORDS, length - reach(length)), length + 1) if length - n <= reach(n)]
    return [(f"w{prefix}", a, b, 2 * reach(n) + 1) for n in others for prefix, a, b in _places(length, n, reach(n))]


def _key(text: str, differing: int) -> int:
    """A hash whose last six bits say how many signature bits may differ between lines that share it."""
    return xxhash.xxh64_intdigest(text) & ~63 | min(differing, 63)


def line_keys(line: str, edits: int) -> set[int]:
    """Keys of a line's own segments, and of its substrings that may be a segment of a line as long or shorter."""
    return {_key(prefix + line[a:b], 2 * edits) for prefix, a, b in _key_places(len(line), edits)}


def word_keys(words: list[str], edits: int) -> set[int]:
    """The same for a line's words, so that lines that are ``alike`` and have enough words share a key."""
    return {_key(prefix + " ".join(words[a:b]), most) for prefix, a, b, most in _word_places(len(words), edits)}


def _signatures(lines: list[str]) -> np.ndarray:
    """One bit per character class, set if it occurs an odd number of times; an edit changes at most two."""
    flat = np.frombuffer("\0".join([*lines, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum([len(x) + 1 for x in lines])[:-1]]).astype(np.int64)
    return np.bitwise_xor.reduceat(np.uint64(1) << (flat * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58)), starts)


def _word_signatures(lines: list[list[str]]) -> np.ndarray:
    """The same for classes of words, by the sum of their characters; an edited word changes at most two bits, a word cut in two three."""
    flat = np.frombuffer("".join(" ".join([*words, ""]) for words in lines).encode("utf-32-le", "surrogatepass"), "<u4")
    words = np.add.reduceat(flat, np.concatenate([[0], np.flatnonzero(flat == ord(" "))[:-1] + 1]), dtype=np.uint64)
    starts = np.concatenate([[0], np.cumsum([len(x) for x in lines])[:-1]]).astype(np.int64)
    return np.bitwise_xor.reduceat(np.uint64(1) << (words * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58)), starts)


def _candidates(keyed: DataFrame, every: bool) -> DataFrame:
    """Pairs of line ids that share a key and have like signatures; with ``every`` all of them, else as few as join them up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, rows in whole_buckets(batches, 1):
            bits, most = rows[:, 0].astype(np.uint64), np.where(rows[:, 2] == 63, 64, rows[:, 2])
            if not every:
                for radius in np.unique(most):
                    of = np.flatnonzero(most == radius)
                    a, b = linking_pairs(buckets[of], bits[of], radius)
                    yield pa.record_batch([pa.array(rows[of[a], 1]), pa.array(rows[of[b], 1])], names=["a", "b"])
                continue
            at, step = np.arange(len(rows) - 1), 1
            while len(at := at[at + step < len(rows)]) and len(at := at[buckets[at] == buckets[at + step]]):
                near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= most[at]]
                yield pa.record_batch([pa.array(rows[near, 1]), pa.array(rows[near + step, 1])], names=["a", "b"])
                step += 1

    dealt = keyed.repartition("key").sortWithinPartitions("key", "bits", "id")
    return dealt.select("key", "bits", "id", F.col("key").bitwiseAND(63)).mapInArrow(run, "a long, b long").distinct()


def _with_texts(spark: SparkSession, pairs: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs and the lines they name, both stored: they are few beside all lines, and Spark knows their sizes."""
    path = work_path(spark, "line-pairs")
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().write.parquet(f"{path}/ids")
    lines.select("id", "line").join(spark.read.parquet(f"{path}/ids"), "id", "left_semi").write.parquet(f"{path}/lines")
    return pairs, spark.read.parquet(f"{path}/lines")


def _verified(pairs: DataFrame, text: DataFrame, edits: int) -> DataFrame:
    """The pairs with ``near``: whether they are ``alike``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [alike(x, y, edits) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(near, pa.bool_())], names=["a", "b", "near"])

    both = pairs.join(text.toDF("a", "x"), "a").join(text.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return both.mapInArrow(run, "a long, b long, near boolean")


def near_lines(spark: SparkSession, lines: DataFrame, edits: int) -> DataFrame:
    """(node, root) of distinct lines (``id``, ``line``) that chains of ``alike`` lines join to a smaller id.

    Most groups of like lines are joined by a few pairs.  Where one of those
    pairs fails its check, all pairs of its keys with like signatures are checked.
    Each line of such a pair is in one of the first pairs too, so the rest of the
    lines need not be looked at again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            words = [x.split() for x in texts]
            # One edit may join two of eight words: such lines are looked up both ways.
            few = [i for i, w in enumerate(words) if len(w) <= FEWEST_WORDS + edits - 1]
            many = [i for i, w in enumerate(words) if len(w) >= FEWEST_WORDS]
            keys = [line_keys(texts[i], edits) for i in few] + [word_keys(words[i], edits) for i in many]
            if not keys:
                continue
            bits = [_signatures([texts[i] for i in few])] if few else []
            bits += [_word_signatures([words[i] for i in many])] if many else []
            bits = np.concatenate(bits).view(np.int64)
            which = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            flat = np.array([k for ks in keys for k in ks], np.uint64).view(np.int64)
            ids = batch.column(0).take(pa.array(np.array(few + many, np.int64)[which]))
            yield pa.record_batch([pa.array(flat), pa.array(bits[which]), ids], names=["key", "bits", "id"])

    def keys_of(some: DataFrame) -> DataFrame:
        return some.select("id", "line").mapInArrow(run, "key long, bits long, id long")

    pairs, text = _with_texts(spark, _candidates(keys_of(lines), every=False), lines)
    checked = _verified(pairs, text, edits).checkpoint()
    links = checked.filter("near").select("a", "b")
    failed = checked.filter("NOT near").select(F.explode(F.array("a", "b")).alias("id")).distinct()
    if not failed.isEmpty():
        doubtful = keys_of(text.join(failed, "id", "left_semi")).select("key").distinct()
        again = _candidates(keys_of(text).join(doubtful, "key", "left_semi").select("key", "bits", "id"), every=True)
        links = links.union(_verified(again, text, edits).filter("near").select("a", "b"))
    return components(spark, links)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, edits: int = 1, min_chars: int = 20) -> DataFrame:
    """Each document without the lines that repeat an earlier one.

    Lines are cut at newlines.  Those of fewer than ``min_chars`` code points
    always stay.  Of the others, lines joined by chains of ``alike`` lines are one
    class: they differ in at most ``edits`` characters or, from eight words on, in
    a changed word.  Its first line by ``doc_id`` and place stays.  Returns
    ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``.  A null text counts as
    empty: one line.  Rows with one ``doc_id`` count as one document each but
    lose the same lines; rows with a null id are kept whole.
    """
    path = work_path(spark, "lines")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split(text, "\n")).alias("no", "line"))
    long = split.filter(F.length("line") >= max(min_chars, edits + 1))
    # One number per line that sorts by document, then place: Spark finds its minimum without sorting the lines.
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("no")
    distinct = long.groupBy("line").agg(F.min(place).alias("first"))
    distinct.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{path}/distinct")
    lines = spark.read.parquet(f"{path}/distinct")

    roots = near_lines(spark, lines, edits)
    named = lines.select("id", "first", F.md5("line").alias("digest"))
    classed = named.join(roots, named.id == roots.node, "left").withColumn("root", F.coalesce("root", "id"))
    stays = classed.groupBy("root").agg(F.min("first").alias("stays"))
    places = long.select("doc_id", "no", F.md5("line").alias("digest")).join(classed.join(stays, "root").select("digest", "stays"), "digest")
    dropped = places.filter(place != F.col("stays")).groupBy("doc_id").agg(F.collect_set("no").alias("dropped"))

    every = F.split(text, "\n")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.filter(every, lambda _, i: ~F.array_contains(gone, i))
    return docs.select("doc_id", "text").join(dropped, "doc_id", "left").select(
        "doc_id", F.size(every).alias("n_lines"), F.size(gone).alias("n_dropped"), F.array_join(kept, "\n").alias("text")
    )
