"""Phrases whose words belong together, from a weighted de Bruijn graph of each language.

Nodes are phrases, and every four words in a row are an edge that weighs as
often as they occur.  Only these edges are counted in the texts.  What flows
out of a node is how often its phrase occurs: the sum of its edges, and of the
shorter ones that end there with a piece of text.  A phrase whose flow runs on
into one longer phrase, or nearly so, is merged with it.

Most edges are rare, and phrases below the least count are of no interest.  So
words, pairs and then triples of frequent pairs are added up in a bit table of
fixed size first.  Where one of them is certain to be too rare, no phrase can
span it, and edges end there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.llm.parts import text_slices
from clickrank.llm.word_codes import CodedWords, coded_words, mixed, phrase_codes
from clickrank.session import work_path

LONGEST = 4
#: The table of frequent words, pairs and triples has 2 ** 27 bits, 16 MB, whatever the size of the texts.
TABLE_BITS = 27
SLICE = 2_000_000
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _language_words(batch: pa.RecordBatch, seed: int) -> Iterator[tuple[pa.Array, CodedWords]]:
    """Slices of (language, text) rows: the languages, and words with a code per language and word."""
    for start, texts in text_slices(batch.column(1), SLICE):
        languages = batch.column(0).slice(start, len(texts))
        words = coded_words(texts, b" \t", b".,;:!?\n\v\f\r", lower=True)
        known = languages.dictionary_encode()
        language = np.array([xxhash.xxh64_intdigest(x) for x in known.dictionary.to_pylist()], np.uint64)[known.indices.to_numpy()]
        words.codes = np.maximum(mixed(words.codes + language[words.texts], seed), np.uint64(1))
        yield languages, words


def _buckets(words: CodedWords, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The table's bit for every ``length`` words in a row, and whether these are in one piece."""
    bucket = phrase_codes(words.codes, length) >> np.uint64(64 - TABLE_BITS)
    return bucket, words.pieces[: len(bucket)] == words.pieces[length - 1 :]


def _in_table(table: np.ndarray, words: CodedWords, length: int) -> np.ndarray:
    """Whether every ``length`` words in a row are in one piece and may be frequent; False where the words run out."""
    buckets, one_piece = _buckets(words, length)
    found = table[buckets >> np.uint64(3)] >> (buckets & np.uint64(7)).astype(np.uint8) & 1 == 1
    return np.append(found & one_piece, np.zeros(len(words.codes) - len(found) + LONGEST, bool))


def _add_frequent(texts: DataFrame, table: np.ndarray, lengths: list[int], least: int, seed: int) -> np.ndarray:
    """The table with a bit more for every bucket whose phrases occur ``least`` times or more together.

    Phrases of three words only count where both their pairs are in the table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _language_words(batch, seed):
                buckets = []
                for length in lengths:
                    bucket, possible = _buckets(words, length)
                    if length > 2:
                        pairs = _in_table(table, words, 2)
                        possible = possible & pairs[: len(bucket)] & pairs[1 : len(bucket) + 1]
                    buckets.append(bucket[possible])
                found, n = np.unique(np.concatenate(buckets), return_counts=True)
                yield pa.record_batch([pa.array(found.astype(np.int32)), pa.array(n.astype(np.int32))], names=["bucket", "n"])

    # Each slice's counts are added up already, and few buckets recur: adding up again before the shuffle only takes memory.
    full = texts.mapInArrow(run, "bucket int, n int").repartition("bucket").groupBy("bucket").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    bytes_ = full.groupBy(F.shiftright("bucket", 3).alias("at")).agg(F.bit_or(F.expr("shiftleft(1, bucket & 7)")).alias("bits")).toArrow()
    out = table.copy()
    out[bytes_["at"].to_numpy()] |= bytes_["bits"].to_numpy().astype(np.uint8)
    return out


def _edges(texts: DataFrame, table: np.ndarray, seed: int) -> DataFrame:
    """(w1 .. w4, n): the words from each place on, 0 beyond the end of a piece or of what may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _language_words(batch, seed):
                single, pair, triple = (_in_table(table, words, length) for length in (1, 2, 3))
                codes = np.append(words.codes, np.zeros(LONGEST, np.uint64))
                at = np.flatnonzero(single)
                columns, reached = [codes[at]], np.ones(len(at), bool)
                for i in range(1, LONGEST):
                    reached = reached & (triple[at + i - 2] if i > 1 else pair[at])
                    columns.append(np.where(reached, codes[at + i], np.uint64(0)))
                hashed = columns[0]
                for column in columns[1:]:
                    hashed = mixed(hashed) + column
                order = np.argsort(hashed)
                columns = [c[order] for c in columns]
                new = np.ones(len(at), bool)
                new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
                first = np.flatnonzero(new)
                n = np.diff(np.append(first, len(at)))
                yield pa.record_batch([*(pa.array(c[first].view(np.int64)) for c in columns), pa.array(n)], names=[*_WORDS, "n"])

    return texts.mapInArrow(run, ", ".join(f"{w} long" for w in _WORDS) + ", n long")


def _vocabulary(texts: DataFrame, table: np.ndarray, seed: int) -> DataFrame:
    """(code, lang, word, n): the words that may be frequent; without a word, the number of all words of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for languages, words in _language_words(batch, seed):
                at = np.flatnonzero(_in_table(table, words, 1))
                code, first = np.unique(words.codes[at], return_index=True)
                at = at[first]
                spelled = [words.raw[a:b].tobytes().decode() for a, b in zip(words.begins[at], words.ends[at])]
                yield pa.record_batch(
                    [pa.array(code.view(np.int64)), languages.take(pa.array(words.texts[at])), pa.array(spelled, pa.string()), pa.array(np.zeros(len(at), np.int64))],
                    names=names,
                )
                n = np.bincount(words.texts, minlength=len(languages))
                yield pa.record_batch([pa.nulls(len(n), pa.int64()), languages, pa.nulls(len(n), pa.string()), pa.array(n)], names=names)

    names = ["code", "lang", "word", "n"]
    found = texts.mapInArrow(run, "code long, lang string, word string, n long")
    return found.groupBy("code", "lang", "word").agg(F.sum("n").alias("n"))


def _phrase_counts(edges: DataFrame, least: int) -> DataFrame:
    """(codes, a): every phrase of one to four words that occurs ``least`` times or more, by summing what flows out of it.

    Edges are dealt out by their first two words and sorted, so those of one
    phrase follow each other and only a running sum is held per length.  A single
    word's edges lie in many tasks, whose sums are added up afterwards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, int]] = {}

        def rows(length: int, phrases: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            counts = (phrases[:, -1] != 0) & ((n >= least) | (length == 1))
            phrases, n = phrases[counts], n[counts]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(phrases.ravel()), length).cast(pa.list_(pa.int64()))
            return pa.record_batch([lists, pa.array(n)], names=["codes", "n"])

        for batch in batches:
            if not len(batch):
                continue
            *words, n = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            new = np.zeros(len(n), bool)
            new[0] = True
            for length in range(1, LONGEST + 1):
                new[1:] |= words[length - 1][1:] != words[length - 1][:-1]
                first = np.flatnonzero(new)
                phrases, sums = np.column_stack([w[first] for w in words[:length]]), np.add.reduceat(n, first)
                if length in held:
                    phrase, before = held[length]
                    if (phrase == phrases[0]).all():
                        sums[0] += before
                    else:
                        phrases, sums = np.vstack([phrase, phrases]), np.append(before, sums)
                held[length] = phrases[-1], sums[-1]
                yield rows(length, phrases[:-1], sums[:-1])
        for length, (phrase, before) in held.items():
            yield rows(length, phrase[None], np.array([before]))

    flow = edges.repartition("w1", "w2").sortWithinPartitions(*_WORDS).mapInArrow(run, "codes array<long>, n long")
    return flow.groupBy("codes").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with ``l``, ``r`` and ``score`` of the cut that scores lowest."""
    length = F.size("codes")
    cuts = counts.filter(length > 1).select("codes", "a", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("codes", F.lit(1), F.col("k"))).withColumn("right", F.slice("codes", F.col("k") + 1, F.size("codes") - F.col("k")))
    both = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    # The product may pass 64 bits.
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(19,0)) DIV (CAST(l AS DECIMAL(19,0)) + r)")
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("worst")
    return both.groupBy("codes", "a").agg(worst).select("codes", "a", "worst.l", "worst.r", "worst.score")


def _run_on(counts: DataFrame, percent: int) -> DataFrame:
    """The phrases of which ``percent`` or more occur inside one longer phrase."""
    longer = counts.filter(F.size("codes") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("codes") - 1)))
    inside = longer.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("codes") - F.col("size") + 1)))
    most = inside.groupBy(F.slice("codes", F.col("at"), F.col("size")).alias("codes")).agg(F.max("a").alias("within"))
    share = F.col("within").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * percent
    return counts.join(most, "codes").filter(share).select("codes")


def find_phrases(
    spark: SparkSession, docs: DataFrame, least: int = 30, top: int = 2000, percent: int = 80, seed: int = 0
) -> DataFrame:
    """The ``top`` phrases of two to four words of every language, those first whose words are seldom apart.

    A to Z count as a to z.  Texts are cut into pieces at ``.,;:!?`` and line
    breaks, and those into words at spaces and tabs; phrases do not go beyond a
    piece.  A phrase must occur ``least`` times.  Cut in two, with parts that
    occur ``l`` and ``r`` times, it scores 2,000,000 * a / (l + r), rounded down;
    the cut with the lowest score counts, then the one with the shortest first
    part.  Phrases of which ``percent`` percent or more lie in one longer phrase
    are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``.  Ties go to the more frequent phrase, then in
    byte order.  A null language is ``und``; a null text has no words.  Repeated
    rows count as often as they are there.  Other columns play no part, and an
    empty table has no phrases.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    while True:
        table = _add_frequent(texts, np.zeros(1 << TABLE_BITS - 3, np.uint8), [1, 2], least, seed)
        path = work_path(spark, "phrases")
        _vocabulary(texts, table, seed).write.parquet(f"{path}/words")
        words = spark.read.parquet(f"{path}/words")
        # Two words with one code would be counted as one: then all codes are drawn anew.
        if words.filter("code IS NOT NULL").groupBy("code").count().filter("count > 1").isEmpty():
            break
        seed += 1
    table = _add_frequent(texts, table, [3], least, seed)
    _phrase_counts(_edges(texts, table, seed), least).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    chosen = _scored(counts).join(_run_on(counts, percent), "codes", "left_anti")
    spelled = (
        chosen.select("codes", F.posexplode("codes").alias("at", "code"))
        .join(words.filter("code IS NOT NULL").select("code", "lang", "word"), "code")
        .groupBy("codes", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .select("codes", "lang", F.array_join("spelled.word", " ").alias("phrase"))
    )
    totals = words.filter("code IS NULL").select("lang", "n")
    # The best of each share of a language's phrases come first, so that no task ranks them all.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = chosen.join(spelled, "codes").withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for group in (["lang", "share"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
