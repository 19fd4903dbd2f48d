"""Token ids by the ``tokenizers`` library, with repeated parts of texts encoded once."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from clickrank.llm.parts import PartEncoder, word_and_signs

#: Below the first of these letters all are in composed form and have one lower-case form wherever they stand;
#: only the second one's lower-case form is more than a letter.
_AFTER_LATIN, _DOTTED_I = "ɐ", "İ"


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class _Mapped(dict):
    """Character to the symbols that the tokenizer's model sees for it."""

    def __init__(self, split):
        self._split = split

    def __missing__(self, code: int) -> str:
        out = self[code] = "".join(s for s, _ in self._split(chr(code)))
        return out


class LibraryTokenizer:
    """Ids without special tokens; strings of special tokens in a text are ordinary text."""

    def __init__(self, definition: str, max_pieces: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self.size = self._tokenizer.get_vocab_size()
        self._tokenize = self._tokenizer.model.tokenize
        self._normalize = self._tokenizer.normalizer.normalize_str if self._tokenizer.normalizer else str
        self._split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._symbols = _Mapped(self._split)
        # What this tokenizer makes of a plain word tells whether it drops the space and lowers letters.
        self._lowers = self._normalize("Ab") == "ab"
        self._plain = {("Ab" if not self._lowers else "ab", ","): "", ("ĠAb" if not self._lowers else "Ġab", ","): "Ġ"}.get(
            tuple(s for s, _ in self._split(self._normalize(" Ab,")))
        )
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._max_pieces = max_pieces
        self._parts = PartEncoder(self._encode_parts)
        self.encode = self._parts.encode

    def _pieces_of(self, part: str) -> list[str]:
        if self._plain is not None and (found := word_and_signs(part)):
            word, signs = found
            ascii_only = word.isascii()
            if ascii_only or (max(word) < _AFTER_LATIN and _DOTTED_I not in word):
                word = (word.lower() if self._lowers else word)[1:]
                word = self._plain + (word if ascii_only else word.translate(self._symbols))
                return [word, signs] if signs else [word]
        return [s for s, _ in self._split(self._normalize(part))]

    def _encode_parts(self, parts: list[str]) -> list[Sequence[int]]:
        if len(self._pieces) > self._max_pieces:
            self._pieces = {}
        known, out = self._pieces, []
        for part in parts:
            pieces = self._pieces_of(part)
            for p in pieces:
                if p not in known:
                    known[p] = tuple([t.id for t in self._tokenize(p)])
            out.append(known[pieces[0]] if len(pieces) == 1 else [i for p in pieces for i in known[p]])
        return out


_TOKENIZERS: dict[bytes, LibraryTokenizer] = {}


def tokenizer_of(definition: str) -> LibraryTokenizer:
    """This worker's tokenizer; it outlives a task, and with it the parts it knows."""
    key = hashlib.sha256(definition.encode()).digest()
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = LibraryTokenizer(definition)
    return _TOKENIZERS[key]
