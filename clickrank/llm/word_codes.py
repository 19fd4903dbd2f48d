"""Words of many texts at once, each as a 64-bit number that follows from its bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = 0xD6E8FEB86659FD93
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class CodedWords:
    """Words of texts in order.

    ``raw`` holds the texts' bytes, a line feed after each; word i lies at
    ``begins[i]:ends[i]``.  ``texts`` is each word's text, ``pieces`` the number
    of breaks before it, and ``codes`` its number.
    """

    raw: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    pieces: np.ndarray
    codes: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """The numbers with their bits well spread; no two become equal."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def coded_words(texts: pa.Array, gaps: bytes, breaks: bytes = b"\n", lower: bool = False) -> CodedWords:
    """Cut texts without nulls into words at ``gaps`` and ``breaks``; with ``lower``, A to Z count as a to z."""
    raw = np.frombuffer("\n".join([*texts.to_numpy(zero_copy_only=False), ""]).encode(), np.uint8)
    if lower:
        raw = _LOWER[raw]
    kind = np.zeros(256, np.uint8)
    kind[np.frombuffer(gaps, np.uint8)] = 1
    kind[np.frombuffer(breaks + b"\n", np.uint8)] = 2
    kinds = kind[raw]
    inside = np.concatenate([[False], kinds == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    starts = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    # A word's number is a polynomial of its bytes: a difference of running sums, scaled back to the word's start.
    running = raw.astype(np.uint64)
    running += np.uint64(1)
    running *= _powers(_ODD, len(raw))
    np.cumsum(running, out=running)
    before = np.where(begins > 0, running[begins - 1], np.uint64(0))
    codes = (running[ends - 1] - before) * _powers(pow(_ODD, -1, 1 << 64), len(raw))[begins]
    return CodedWords(
        raw, begins, ends, np.searchsorted(starts, begins, side="right"), np.cumsum(kinds == 2, dtype=np.int32)[begins], mixed(codes)
    )


def phrase_codes(codes: np.ndarray, words: int) -> np.ndarray:
    """A number for every ``words`` words in a row."""
    n = max(0, len(codes) - words + 1)
    out = codes[:n].copy()
    for i in range(1, words):
        out = out * np.uint64(_ODD) + codes[i : i + n]
    return mixed(out)
