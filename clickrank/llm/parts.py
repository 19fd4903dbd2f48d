"""Tokenise whole texts by encoding each distinct space-delimited part once.

Tokenisers that split text before merging never merge across a space that
follows a visible character.  So a text can be cut there, every distinct part
encoded once per worker, and the text's ids put together from the parts' ids.
The result equals encoding the text in one piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of consecutive slices of about ``max_bytes``; a longer text is a slice of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def gather_ranges(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``pool[start:start + length]`` of every range, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


#: A space after white space and before more of it or the end of the text.
_CUT_IN_SPACE = r"[\s\v\x1c-\x1f\x{85}\p{Z}] (?:[\s\v\x1c-\x1f\x{85}\p{Z}]|\z)"


def _cut(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct parts, each text's parts as indexes into them, and the texts' bounds in those.

    Every part but a text's first one starts with the space it was cut at.  A
    cut inside a run of white space would not be safe, so there the parts are
    joined again, and an empty part takes the place of each joined one.
    """
    split = pc.split_pattern(texts.cast(pa.large_string()), " ")
    bounds = split.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    parts = [" " + w for w in words]
    heads, which = np.unique(codes[bounds[:-1]], return_inverse=True)
    codes[bounds[:-1]] = len(parts) + which
    parts += [words[h] for h in heads]

    if pc.any(pc.match_substring_regex(texts, _CUT_IN_SPACE)).as_py():
        opens = np.array([p[1:2].isspace() or p == " " for p in parts])
        closes = np.array([p[-1:].isspace() for p in parts])
        joined = np.zeros(len(codes), bool)
        joined[1:] = closes[codes[:-1]] & opens[codes[1:]]
        joined[bounds[:-1]] = False
        empty = len(parts)
        parts.append("")
        runs = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
        for a, b in zip(runs[::2] - 1, runs[1::2]):
            parts.append("".join([parts[c] for c in codes[a:b]]))
            codes[a] = len(parts) - 1
            codes[a + 1 : b] = empty
    return parts, codes, bounds


def word_and_signs(part: str) -> tuple[str, str] | None:
    """A space and letters, and the punctuation after them; None for any other part."""
    word = part.rstrip(".,;:!?")
    return (word, part[len(word) :]) if word[1:].isalpha() and word[0] == " " else None


class PartEncoder:
    """Encodes texts by their parts and remembers parts between calls.

    ``encode_parts`` turns a list of distinct parts into one id sequence each.
    Once it holds ``max_parts`` parts or ``max_ids`` ids, those that the most
    slices of text had stay, up to half of either, and the rest are forgotten.
    """

    def __init__(
        self,
        encode_parts: Callable[[list[str]], Sequence[Sequence[int]]],
        max_parts: int = 250_000,
        max_ids: int = 2_500_000,
    ):
        self._encode_parts = encode_parts
        self._max_parts, self._max_ids = max_parts, max_ids
        self._known: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._uses = np.zeros(0, np.float32)

    def _forget(self) -> None:
        stay = np.argsort(-self._uses, kind="stable")[: self._max_parts // 2]
        stay = np.sort(stay[np.cumsum(self._lengths[stay]) <= self._max_ids // 2])
        parts = list(self._known)  # in the order of their numbers
        self._known = {parts[i]: n for n, i in enumerate(stay.tolist())}
        self._ids = gather_ranges(self._ids, self._starts[stay], self._lengths[stay])
        self._lengths = self._lengths[stay]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._uses = self._uses[stay] / 2  # what was common long ago counts less

    def _learn(self, parts: list[str]) -> None:
        new = list(dict.fromkeys(p for p in parts if p not in self._known))
        if not new:
            return
        ids = self._encode_parts(new)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, flat])
        self._uses = np.concatenate([self._uses, np.zeros(len(new), np.float32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (no nulls) in order, and each text's bounds in them."""
        parts, codes, bounds = _cut(texts)
        if len(self._known) > self._max_parts or len(self._ids) > self._max_ids:
            self._forget()
        self._learn(parts)
        known = np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))
        self._uses[known] += 1
        known = known[codes]
        lengths = self._lengths[known]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return gather_ranges(self._ids, self._starts[known], lengths), ends[bounds]
