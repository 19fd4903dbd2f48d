"""A quality score learned from preferences between documents (Bradley-Terry).

Of two documents, the one with the higher score is preferred with a probability
that follows the logistic curve of the difference.  A pair of labelled
documents, one good and one bad, is one such preference.  The score at the
quantile that splits the labelled documents in their true shares becomes 0.5.

All labelled documents take part.  They are dealt into parts of bounded size,
each part learns a ranker in a task of its own, and the rankers are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.parts import text_slices
from clickrank.llm.quality_rules import SLICE, descend, scaled
from clickrank.llm.text_features import Words, ngram_scores, ngram_shares, text_counts, words_of


@dataclass
class Ranker:
    ngram_weights: np.ndarray
    rate_weights: np.ndarray
    bits: int
    threshold: float
    spread: float


def text_rates(texts: pa.Array, words: Words) -> np.ndarray:
    """Per text: how long it is, how much of it repeats, and how long its words are."""
    counts = text_counts(texts, words)
    n = np.maximum(1, counts["n_words"])
    distinct = np.unique(words.docs * (int(words.codes.max(initial=0)) + 1) + words.codes)
    kinds = np.bincount(distinct // (int(words.codes.max(initial=0)) + 1), minlength=len(texts))
    return np.column_stack([
        np.log1p(counts["n_words"]), counts["n_repeat_words"] / n, kinds / n,
        counts["n_dup_lines"] / n, counts["n_symbols"] / n, np.minimum(50, counts["word_chars"] / n),
    ]).astype(np.float32)


def fit_ranker(x: np.ndarray, y: np.ndarray, bits: int, pairs: int = 50_000, penalty: float = 1e-2, seed: int = 7) -> Ranker:
    """Learn from ``pairs`` drawn preferences of a good over a bad document.

    Without both kinds there is nothing to prefer: every document then scores 0.5.
    """
    good, bad = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    if not len(good) or not len(bad):
        return Ranker(np.zeros(3 << bits, np.float32), np.zeros(6, np.float32), bits, 0.0, 1.0)
    z, factor = scaled(x)
    few = np.ones(z.shape[1], np.float32)
    few[3 << bits :] = 20  # a handful of rates would drown among thousands of buckets
    z, factor = z * few, factor * few
    draw = np.random.default_rng(seed)
    better, worse = draw.choice(good, pairs), draw.choice(bad, pairs)

    def gradient(w: np.ndarray) -> np.ndarray:
        score = z @ w
        missed = 1 / (1 + np.exp(np.clip(score[better] - score[worse], -30, 30)))
        pull = np.bincount(worse, missed, len(y)) - np.bincount(better, missed, len(y))
        return z.T @ (pull / pairs).astype(np.float32) + penalty * w

    w = descend(gradient, z.shape[1], 20 / ((z * z).sum(axis=1).mean() + penalty)) * factor
    score = x @ w
    threshold = (np.quantile(score, len(bad) / len(y), method="higher") + np.quantile(score, len(bad) / len(y), method="lower")) / 2
    return Ranker(w[: 3 << bits], w[3 << bits :], bits, float(threshold), float(score.std() or 1) / 4)


def learn_ranker(docs: DataFrame, labels: DataFrame, rows: int, bits: int) -> Ranker:
    """The average of the rankers of all parts, each of about ``rows`` labelled documents.

    A part without both kinds has no preferences and does not count.
    """

    def learn(part: pa.Table) -> pa.Table:
        # Rows arrive in the order of the files; the fit must not depend on it.
        part, found = part.sort_by("place"), [np.zeros((0, (3 << bits) + 6), np.float32)]
        for batch in part.to_batches():
            for _, texts in text_slices(batch.column("text"), SLICE):
                texts = texts.fill_null("")
                found.append(np.hstack([ngram_shares(texts, bits), text_rates(texts, words_of(texts))]))
        y = part["quality"].to_numpy()
        ranker = fit_ranker(np.concatenate(found), y, bits)
        numbers = np.concatenate([ranker.ngram_weights, ranker.rate_weights, [ranker.threshold, ranker.spread]]).astype(float)
        return pa.table({"numbers": pa.array([numbers] if {0, 1} <= set(y.tolist()) else [], pa.list_(pa.float64()))})

    known = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int"))
    parts = max(1, -(-known.count() // rows))
    # Labels grow with the documents, so they are merged at every size instead of being sent to every task.
    texts = docs.select("doc_id", F.col("text").cast("string")).join(known.hint("merge"), "doc_id").select("quality", "text", F.xxhash64("doc_id", "text").alias("place"))
    rankers = texts.groupBy(F.pmod("place", F.lit(parts)).alias("part")).applyInArrow(learn, "numbers array<double>")
    # Decimals add up to the same sum in any order.
    mean = rankers.select(F.posexplode("numbers").alias("at", "number")).groupBy("at").agg(F.avg(F.col("number").cast("decimal(28,18)")).cast("double").alias("mean"))
    found = mean.toArrow().sort_by("at")["mean"].to_numpy()
    if not len(found):
        return fit_ranker(np.zeros((0, (3 << bits) + 6), np.float32), np.zeros(0), bits)
    weights = found[:-2].astype(np.float32)
    return Ranker(weights[: 3 << bits], weights[3 << bits :], bits, float(found[-2]), float(found[-1]))


def rank_documents(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; a null text counts as empty and is scored too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1), SLICE):
                texts = texts.fill_null("")
                words = words_of(texts)
                raw = ngram_scores(words, ranker.ngram_weights, ranker.bits) + (text_rates(texts, words) * ranker.rate_weights).sum(axis=1)
                score = 1 / (1 + np.exp(np.clip((ranker.threshold - raw) / ranker.spread, -30, 30)))
                yield pa.record_batch([batch.column(0).slice(start, len(texts)), pa.array(score, pa.float64())], names=["doc_id", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def score_held_out(docs: DataFrame, labels: DataFrame, held_out: Column, rows: int = 3_000, bits: int = 10) -> DataFrame:
    """Learn from all labels outside ``held_out`` (a condition on ``doc_id``), about ``rows`` in a task, and score all ``docs``."""
    scored = rank_documents(docs, learn_ranker(docs, labels.filter(~held_out), rows, bits))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
