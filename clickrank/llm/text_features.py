"""Word and character counts of many texts at once, and hashed n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


@dataclass
class Words:
    """Words (runs of anything but ASCII white space) of texts without nulls.

    ``raw`` holds the texts' bytes with a space after each; text i starts at
    ``starts[i]``.  ``codes`` are equal for equal words; ``docs`` are their texts.
    """

    raw: np.ndarray
    starts: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    codes: np.ndarray


def words_of(texts: pa.Array) -> Words:
    raw = np.frombuffer((" ".join(["", *texts.to_numpy(zero_copy_only=False), ""])).encode(), np.uint8)[1:]
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    starts = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.concatenate([[False], ~_SPACE[raw]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])  # the last byte is a space, so words come to an end
    begins, ends = edges[::2], edges[1::2]
    docs = np.searchsorted(starts, begins, side="right") - 1
    gaps = np.concatenate([begins, [len(raw)]])
    # Words as an Arrow array over the same bytes: each runs to the next one, so trim the space.
    words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(gaps.astype(np.int64)), pa.py_buffer(raw))
    codes = pc.ascii_rtrim(words, " \t\n\v\f\r").dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return Words(raw, starts, begins, ends, docs, codes.astype(np.int64))


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def repeated_words(words: Words, window: int = 3) -> np.ndarray:
    """Per text, words that lie in a window of words found twice or more in that text."""
    n, texts = len(words.codes), len(words.starts) - 1
    if n < window:
        return np.zeros(texts, np.int64)
    # Number the windows by what they say, one more word at a time, and then by text.
    key, distinct = words.codes, int(words.codes.max()) + 1
    for i in range(1, window):
        key = (_ranks(key) if i > 1 else key)[: n - i] * distinct + words.codes[i:]
    key = _ranks(key * texts + words.docs[: len(key)])
    whole = words.docs[: len(key)] == words.docs[window - 1 :]
    often = np.bincount(key[whole], minlength=int(key.max()) + 1) > 1
    found = np.flatnonzero(whole & often[key])
    covered = np.zeros(n, bool)
    for i in range(window):
        covered[found + i] = True
    return np.bincount(words.docs[covered], minlength=texts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word in them that equal an earlier line."""
    lines = pc.split_pattern(texts.cast(pa.large_string()), "\n")
    docs = pc.list_parent_indices(lines).to_numpy(zero_copy_only=False)
    flat = lines.flatten()
    wordy = pc.not_equal(pc.binary_length(pc.ascii_trim(flat, " \t\n\v\f\r")), 0).to_numpy(zero_copy_only=False)
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    docs, codes = docs[wordy].astype(np.int64), codes[wordy]
    first = np.unique(docs * (int(codes.max(initial=0)) + 1) + codes, return_index=True)[1]
    return np.bincount(docs, minlength=len(texts)) - np.bincount(docs[first], minlength=len(texts))


def text_counts(texts: pa.Array, words: Words | None = None) -> dict[str, np.ndarray]:
    """Counts per text: words, their code points, symbols of ``#*$%&|<>``, repeated lines and words."""
    words = words or words_of(texts)
    per_text = lambda flags: np.add.reduceat(flags, words.starts[:-1], dtype=np.int64) if len(texts) else np.zeros(0, np.int64)
    raw = words.raw
    return {
        "n_words": np.bincount(words.docs, minlength=len(texts)),
        "word_chars": per_text(~_SPACE[raw] & ((raw & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[raw]),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(words),
    }


_ODD = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mix(x: np.ndarray, bits: int) -> np.ndarray:
    return (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def hashed_ngrams(words: Words, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of every n-gram, one pair of arrays per kind: single words, word pairs, four characters.

    Buckets of the kinds do not overlap; each kind has ``2 ** bits``.
    """
    # A string's hash is a polynomial of its bytes: a difference of running sums, scaled back to the string's start.
    values = _powers(_ODD, len(words.raw)) * (words.raw.astype(np.uint64) + np.uint64(1))
    running = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    back = _powers(pow(_ODD, -1, 1 << 64), len(words.raw) + 1)
    hashed = lambda begins, ends: (running[ends] - running[begins]) * back[begins]
    hashes = hashed(words.begins, words.ends)
    pair = words.docs[1:] == words.docs[:-1]
    pairs = (hashes[:-1] * np.uint64(31) + hashes[1:])[pair]
    size = 1 << bits
    characters = np.flatnonzero((words.raw & 0xC0) != 0x80)
    text = np.searchsorted(words.starts, characters, side="right") - 1 if len(words.starts) > 2 else np.zeros(len(characters), np.int64)
    inside = text[:-3] == text[3:]
    four = hashed(characters[:-3][inside], np.append(characters, len(words.raw))[4:][inside])
    return [
        (words.docs, _mix(hashes, bits).astype(np.int64)),
        (words.docs[1:][pair], _mix(pairs, bits).astype(np.int64) + size),
        (text[:-3][inside], _mix(four, bits).astype(np.int64) + 2 * size),
    ]


def ngram_shares(texts: pa.Array, bits: int) -> np.ndarray:
    """One row per text: the share of its n-grams of each kind in each bucket."""
    words = words_of(texts)
    width = 3 << bits
    out = np.zeros((len(texts), width), np.float32)
    for docs, bucket in hashed_ngrams(words, bits):
        counts = np.bincount(docs * width + bucket, minlength=out.size).reshape(out.shape)
        out += counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    return out


def ngram_scores(words: Words, weights: np.ndarray, bits: int) -> np.ndarray:
    """``ngram_shares(texts, bits) @ weights`` without building the shares."""
    n = len(words.starts) - 1
    out = np.zeros(n)
    for docs, bucket in hashed_ngrams(words, bits):
        out += np.bincount(docs, weights[bucket], n) / np.maximum(1, np.bincount(docs, minlength=n))
    return out
