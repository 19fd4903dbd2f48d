"""Byte-level BPE encoding and decoding as recursive DuckDB queries per partition.

A piece of text is a set of (piece, position, token) rows, at first one per
byte.  Each step of the recursion joins neighbouring tokens with the merge
table and contracts the leftmost pair of the lowest rank in every piece, until
no piece has a pair left to merge.  Decoding joins ids with the vocabulary and
strings their bytes together in order.

Spark spreads the texts; a worker encodes each distinct part of its texts once.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.parts import PartEncoder, text_slices, word_and_signs

#: The usual split of byte-level BPE vocabularies: contractions, letters, digits, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Rows keep the order piece, position: the connection runs on one thread and
# keeps insertion order, so lead() and lag() need no sort.  A key holds the
# merged token and, below it, the position: the least key of a piece is the
# leftmost pair of the lowest rank.
#
# A query takes this many steps at most and is then run again on what is left,
# since a recursion keeps the rows of all its steps.
_STEPS = 32
_KEYED = f"""
    SELECT step, piece, pos, tok, prev, (merged::BIGINT << 32) + pos AS key
    FROM (SELECT *, CASE WHEN lead(piece) OVER () = piece THEN (tok::BIGINT << 32) + lead(tok) OVER () END AS pair,
                 CASE WHEN lag(piece) OVER () = piece THEN lag(tok) OVER () END AS prev FROM state WHERE step < {_STEPS})
    LEFT JOIN merges USING (pair)"""

_MERGE_ONE = f"""
WITH RECURSIVE state AS (
    SELECT 0 AS step, piece, pos, tok FROM symbols
    UNION ALL (
    WITH keyed AS MATERIALIZED ({_KEYED}),
         best AS (SELECT piece, min(key) AS best FROM keyed GROUP BY piece HAVING min(key) IS NOT NULL)
    SELECT step + 1, piece, pos, CASE WHEN key = best THEN (key >> 32)::INT ELSE tok END
    FROM (SELECT keyed.*, best, lag(key = best) OVER () AS taken, lag(piece) OVER () AS above
          FROM keyed JOIN best USING (piece))
    WHERE NOT coalesce(taken AND above = piece, false))
)
SELECT step, piece, pos, tok FROM state"""

# One long piece of repetitive text: a step contracts every pair of the lowest rank from the left,
# up to the first whose contraction makes a pair of lower rank, which comes
# next.  This is the same order of merges in fewer steps.  Of overlapping pairs
# (a run of equal tokens) every other one is taken.
_MERGE_RUNS = f"""
WITH RECURSIVE state AS (
    SELECT 0 AS step, piece, pos, tok FROM symbols
    UNION ALL (
    WITH keyed AS MATERIALIZED (SELECT *, key >> 32 AS merged, lead(tok, 2) OVER () AS after, row_number() OVER () AS n FROM ({_KEYED})),
         low AS (SELECT min(merged) AS low FROM keyed HAVING min(merged) IS NOT NULL),
         hits AS MATERIALIZED (
            SELECT n, prev, after, low, n - row_number() OVER (ORDER BY n) AS run FROM keyed JOIN low ON merged = low),
         taken AS MATERIALIZED (
            SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run ORDER BY n) AS nth FROM hits) WHERE nth % 2 = 1),
         stop AS (
            SELECT coalesce(min(n), 1::BIGINT << 60) AS stop FROM (
                SELECT n, low, unnest([(low << 32) + after, (prev::BIGINT << 32) + low, (low << 32) + low]) AS pair FROM taken)
            JOIN merges USING (pair) WHERE merged < low),
         chosen AS (SELECT n, low FROM taken, stop WHERE n <= stop)
    SELECT step + 1, piece, pos, coalesce(c.low, tok)::INT
    FROM (SELECT * FROM keyed, low ORDER BY n) k LEFT JOIN chosen c ON k.n = c.n LEFT JOIN chosen d ON k.n = d.n + 1
    WHERE d.n IS NULL ORDER BY k.n)
)
SELECT step, piece, pos, tok FROM state"""


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


class ByteBpe:
    """One vocabulary in an in-memory DuckDB connection of the calling process."""

    #: Pieces of more bytes are put together from blocks, so that the number of steps does not grow with them.
    LONG_PIECE = 64

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, max_pieces: int = 300_000):
        self._ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
        self._split = regex.compile(pattern).findall
        self._plain_words = pattern == SPLIT_PATTERN  # then a word and the signs after it are two pieces
        self._bytes = np.array([self._ranks[bytes([b])] for b in range(256)], np.int32)
        self._sizes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._sizes[list(self._ranks.values())] = [len(t) for t in self._ranks]
        self._pieces: dict[str, tuple[int, ...]] = {}
        self._max_pieces = max_pieces
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        ids = pa.array(list(self._ranks.values()), pa.int32())
        # Latin-1 keeps each byte as one character.
        vocabulary = pa.table({"id": ids, "token": [t.decode("latin-1") for t in self._ranks]})
        self._db.register("vocabulary_rows", vocabulary)
        self._db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary_rows")
        self._db.execute("""
            CREATE TABLE merges AS
            SELECT (l.id::BIGINT << 32) + r.id AS pair, whole.id AS merged
            FROM (SELECT id, token, unnest(range(1, length(token))) AS cut FROM vocabulary) whole
            JOIN vocabulary l ON l.token = left(whole.token, cut)
            JOIN vocabulary r ON r.token = substr(whole.token, cut + 1)""")
        self._parts = PartEncoder(self._encode_parts)

    def _pieces_of(self, part: str) -> list[str]:
        if self._plain_words and (found := word_and_signs(part)):
            return [found[0], found[1]] if found[1] else [found[0]]
        return self._split(part)

    def _merge(self, pieces: list[bytes], query: str) -> list[tuple[int, ...]]:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
        pos, tok = np.arange(len(flat)) - starts, self._bytes[flat]
        done = []
        while len(piece):
            symbols = {"piece": piece.astype(np.int32), "pos": pos.astype(np.int32), "tok": tok}
            self._db.register("symbols", pa.table(symbols))
            rows = self._db.sql(query).to_arrow_table()
            step, piece, pos, tok = (rows[c].to_numpy() for c in ("step", "piece", "pos", "tok"))
            last = np.zeros(len(pieces), step.dtype)
            last[piece] = step  # rows come step by step, so the last one stays
            final, more = last[piece] == step, step == _STEPS
            done.append([c[final & ~more] for c in (piece, pos, tok)])
            piece, pos, tok = piece[more], pos[more], tok[more]
        piece, pos, tok = map(np.concatenate, zip(*done))
        tok = tok[np.lexsort((pos, piece))].tolist()
        ends = np.cumsum(np.bincount(piece, minlength=len(pieces))).tolist()
        return [tuple(tok[a:b]) for a, b in zip([0, *ends], ends)]

    def _merge_long(self, raw: bytes) -> tuple[int, ...]:
        """Encode overlapping blocks and pass from each to the next at a token that both have in one place.

        That gives the encoding of the whole: whether tokens in a row are one
        depends only on each two neighbours, since a merge across their border
        would happen without the other tokens too.  Blocks of repetitive text
        may share no token; such a piece takes few steps as a whole.
        """
        for half in (64, 256):
            starts = range(0, max(len(raw) - half, 1), half)
            blocks = [raw[a : a + 2 * half] for a in starts]
            distinct = list(dict.fromkeys(blocks))
            ids_of = dict(zip(distinct, self._merge(distinct, _MERGE_ONE)))
            out: list[int] = []
            begin = 0  # where the part taken from a block begins in it
            for n, (start, block) in enumerate(zip(starts, blocks)):
                ids = ids_of[block]
                if n + 1 == len(blocks):
                    return (*out, *ids[begin:])
                after = ids_of[blocks[n + 1]]
                here = {(at, i): k for k, (at, i) in enumerate(self._placed(ids, start))}
                shared = ((here[token], k) for k, token in enumerate(self._placed(after, start + half)) if token in here)
                end, following = next(shared, (None, 0))
                if end is None:
                    break
                out += ids[begin:end]
                begin = following
        return self._merge([raw], _MERGE_RUNS)[0]

    def _placed(self, ids: tuple[int, ...], start: int) -> Iterator[tuple[int, int]]:
        """Every token with the place of its first byte."""
        sizes = self._sizes[list(ids)]
        return zip((start + np.cumsum(sizes) - sizes).tolist(), ids)

    def _encode_parts(self, parts: list[str]) -> list[Sequence[int]]:
        split = [self._pieces_of(p) for p in parts]
        if len(self._pieces) > self._max_pieces:
            self._pieces = {}
        known, new = self._pieces, []
        for text in dict.fromkeys(p for pieces in split for p in pieces if p not in known):
            raw = text.encode()
            if raw in self._ranks:
                known[text] = (self._ranks[raw],)
            elif len(raw) > self.LONG_PIECE:
                known[text] = self._merge_long(raw)
            else:
                new.append(text)
        for i in range(0, len(new), 40_000):
            block = new[i : i + 40_000]
            known.update(zip(block, self._merge([p.encode() for p in block], _MERGE_ONE)))
        return [known[pieces[0]] if len(pieces) == 1 else [i for p in pieces for i in known[p]] for pieces in split]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and each text's bounds in them."""
        return self._parts.encode(texts)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each id sequence ``ids[bounds[i]:bounds[i + 1]]``."""
        sizes = np.diff(bounds)
        doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self._db.register("tokens", pa.table({"doc": doc, "pos": np.arange(len(ids)), "id": ids.astype(np.int32)}))
        # The join keeps the rows' order on one thread; sorting is needed only if it ever did not.
        found = self._db.execute("""
            SELECT doc, string_agg(token, '') AS text, bool_and(follows) AS in_order
            FROM (SELECT doc, token, pos > coalesce(lag(pos) OVER (), -1) AS follows FROM tokens JOIN vocabulary USING (id))
            GROUP BY doc""").fetchall()
        if not all(in_order for _, _, in_order in found):
            found = self._db.execute("""
                SELECT doc, string_agg(token, '' ORDER BY pos), true
                FROM tokens JOIN vocabulary USING (id) GROUP BY doc""").fetchall()
        out = [b""] * len(sizes)
        for d, text, _ in found:
            out[d] = text.encode("latin-1")
        return out


_ENCODERS: dict[tuple[bytes, str], ByteBpe] = {}


def _encoder(rank_file: bytes, pattern: str) -> ByteBpe:
    """This worker's encoder; it outlives a task, and with it the parts it knows."""
    key = hashlib.sha256(rank_file).digest(), pattern
    if key not in _ENCODERS:
        _ENCODERS[key] = ByteBpe(rank_file, pattern)
    return _ENCODERS[key]


def encode_texts(
    docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every text's token ids as ``ids`` array<int>, beside ``id_col``.

    A null text counts as empty and gives no ids.  Rows are handled one by one,
    so repeated or null ids stay as they are; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(rank_file, pattern)
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                ids, bounds = bpe.encode(texts.fill_null(""))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.record_batch([batch.column(0).slice(start, len(texts)), lists], names=[id_col, "ids"])

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>"
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, rank_file: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes of every id array as ``decoded`` binary, beside ``id_col``; null ids count as none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(rank_file, SPLIT_PATTERN)
        for batch in batches:
            lists = batch.column(1).fill_null([])
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            decoded = bpe.decode(lists.flatten().to_numpy(zero_copy_only=False), bounds)
            yield pa.record_batch([batch.column(0), pa.array(decoded, pa.binary())], names=[id_col, "decoded"])

    schema = f"`{id_col}` {tokens.schema[id_col].dataType.simpleString()}, decoded binary"
    return tokens.select(id_col, ids_col).mapInArrow(run, schema)


def round_trip_digests(
    docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, decode its ids again, and report both as digests.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256``, both lowercase hex.  It
    does the work of :func:`encode_texts` and :func:`decode_ids` in one pass,
    so that ids need not leave the worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(rank_file, pattern)
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                ids, bounds = bpe.encode(texts.fill_null(""))
                raw = memoryview(ids.astype("<u4").tobytes())
                yield pa.record_batch(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.array([hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string()),
                        pa.array([hashlib.sha256(t).hexdigest() for t in bpe.decode(ids, bounds)], pa.string()),
                    ],
                    names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)
