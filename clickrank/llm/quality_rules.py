"""Quality rules: count-based rules and a calibrated n-gram classifier with fixed thresholds.

A logistic regression over hashed word and character n-grams learns from
labelled documents.  A share of them is held back to turn its scores into
probabilities.  Documents are scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.parts import text_slices
from clickrank.llm.text_features import ngram_scores, ngram_shares, text_counts, words_of

#: Bytes of text whose n-grams are held at once; each takes about a hundred bytes.
SLICE = 1_000_000


@dataclass
class NgramModel:
    weights: np.ndarray
    bits: int
    slope: float
    shift: float


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, rows: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """n-gram shares and labels of at most ``rows`` labelled documents, the same ones every time.

    The sample is the labelled ids with the smallest hashes.  Their texts stay
    on the executors; only rows of fixed width come back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1), SLICE):
                shares = ngram_shares(texts.fill_null(""), bits)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(shares.ravel()), shares.shape[1]).cast(pa.list_(pa.float32()))
                yield pa.record_batch([*(batch.column(i).slice(start, len(texts)) for i in (0, 2)), lists], names=["label", "place", "shares"])

    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    sample = known.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The sample is bounded by ``rows``, so it can be sent to every task.
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").select("label", "text", F.xxhash64("doc_id", "text"))
    # Rows arrive in the order of the files; the fit must not depend on it.
    found = texts.mapInArrow(run, "label int, place long, shares array<float>").toArrow().sort_by("place")
    y = found["label"].to_numpy().astype(float)
    flat = found["shares"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(y), 3 << bits), y


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scaled(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns divided by their spread, and the factors; columns that never vary get factor 0."""
    spread = x.std(axis=0)
    factor = np.where(spread > 0, 1 / np.maximum(spread, 1e-4), 0).astype(np.float32)
    return (x - x.mean(axis=0)) * factor, factor


def descend(gradient, size: int, step: float, rounds: int = 200) -> np.ndarray:
    """Accelerated gradient descent from zero."""
    w = ahead = np.zeros(size, np.float32)
    for i in range(rounds):
        new = ahead - step * gradient(ahead)
        ahead = new + (i / (i + 3)) * (new - w)
        w = new
    return w


def fit_ngram_model(x: np.ndarray, y: np.ndarray, bits: int, penalty: float = 1e-2) -> NgramModel:
    """Logistic regression on four fifths of the rows, calibrated on the rest.

    Both classes weigh the same in the fit; calibration puts their shares back.
    With one class only, or no rows at all, every text gets that class (or 1).
    """
    if len(set(y.tolist())) < 2:
        return NgramModel(np.zeros(3 << bits, np.float32), bits, 0.0, 30.0 if not len(y) or y[0] else -30.0)
    z, factor = scaled(x)
    rest = np.arange(len(y)) % 5 == 0
    if len(set(y[rest])) < 2 or len(set(y[~rest])) < 2:
        rest[:] = True
        fit = rest
    else:
        fit = ~rest
    a, b = z[fit], y[fit]
    weight = np.where(b == 1, 0.5 / max(1, (b == 1).sum()), 0.5 / max(1, (b == 0).sum())).astype(np.float32)
    bound = (weight[:, None] * a * a).sum() / 4 + penalty  # of the curvature
    w = descend(lambda v: a.T @ (weight * (_sigmoid(a @ v) - b)).astype(np.float32) + penalty * v, z.shape[1], 1 / bound * 20)
    raw = x @ (w * factor)
    slope, shift = calibrate(raw[rest], y[rest])
    return NgramModel((w * factor).astype(np.float32), bits, slope, shift)


def calibrate(scores: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into log-odds, by Newton steps on lightly smoothed targets."""
    mid, spread = scores.mean(), scores.std() or 1.0
    x = np.column_stack([(scores - mid) / spread, np.ones(len(y))])
    positive, negative = (y == 1).sum(), (y == 0).sum()
    target = np.where(y == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    w = np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ w)
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
    return float(w[0] / spread), float(w[1] - w[0] * mid / spread)


def verdicts(texts: pa.Array, model: NgramModel, least: float = 0.5, min_words: int = 50, max_repeated: float = 0.5) -> dict[str, np.ndarray]:
    """Counts of texts without nulls, and whether each is kept.

    ``base_failed`` means too few words, or too large a share of them in
    repeated three-word windows.  The others are kept if the model's
    ``probability`` of good quality reaches ``least``.
    """
    words = words_of(texts)
    out = text_counts(texts, words)
    out["base_failed"] = (out["n_words"] < min_words) | (out["n_repeat_words"] > max_repeated * out["n_words"])
    out["probability"] = _sigmoid(model.slope * ngram_scores(words, model.weights, model.bits) + model.shift)
    out["kept"] = ~out["base_failed"] & (out["probability"] >= least)
    return out


def judge(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``doc_id`` and the :func:`verdicts` of every document.

    A null text counts as empty, so it fails.  Rows are judged one by one,
    repeated ids too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1), SLICE):
                found = verdicts(texts.fill_null(""), model)
                yield pa.record_batch([batch.column(0).slice(start, len(texts)), *(pa.array(found[c]) for c in names)], names=["doc_id", *names])

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"]
    kinds = [*["long"] * 5, "boolean", "boolean", "double"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(map(" ".join, zip(names, kinds)))
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def keep_good(docs: DataFrame, model: NgramModel) -> DataFrame:
    """The documents that the rules keep, with all their columns and without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(at), SLICE):
                yield batch.slice(start, len(texts)).filter(pa.array(verdicts(texts.fill_null(""), model)["kept"]))

    at = docs.columns.index("text")
    return docs.mapInArrow(run, docs.schema)


def learn_rules(docs: DataFrame, labels: DataFrame, rows: int = 3_000, bits: int = 10) -> NgramModel:
    """The model of at most ``rows`` documents that ``labels.quality`` marks."""
    return fit_ngram_model(*labelled_features(docs, labels, "quality", rows, bits), bits)
