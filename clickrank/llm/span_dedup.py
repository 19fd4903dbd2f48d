"""Remove passages that an earlier document has too, by a compacted de Bruijn graph of words.

Every ``words`` words in a row are an edge of the graph.  Following edges whose
lowest phrase hash is the same form a path, so a text is a chain of short paths,
and equal edges of any two texts lie on paths with the same hash.  Paths that
no other document has are done.  Where all paths of one hash are equal, they
are settled as a whole; only where they branch are their edges compared one by
one.  What is found is checked against the words at its place before they go.

A passage may be in a third of all documents.  So every task settles the
copies among its own documents first and sends one of each on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.llm.parts import gather_ranges, text_slices
from clickrank.llm.word_codes import CodedWords, coded_words, mixed, phrase_codes

WHITE_SPACE = b" \t\n\v\f\r"
#: Words whose hashes choose a path's key: more make keys rarer by chance, but paths shorter.
KEY_WORDS = 4
#: Bytes of text looked at together.
SLICE = 8_000_000

_PATH = "key long, code long, doc long, place int, edges int, state string"
# A path's state: to be compared as a whole, edge by edge, or known to be in an earlier document.
_WHOLE, _BRANCHING, _REPEATED = "w", "b", "r"


def _edges(words: CodedWords, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The code of every ``n`` words in a row, and whether they lie in one text."""
    codes = phrase_codes(words.codes, n)
    return codes, words.texts[: len(codes)] == words.texts[n - 1 :]


def _path_codes(edges: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One code per path; with fewer edges than words in an edge, its first and last edge say it all."""
    return mixed(mixed(edges[first]) + edges[first + count - 1] + count.astype(np.uint64))


def _paths(words: CodedWords, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, code, first edge and number of edges of every path."""
    edges, whole = _edges(words, n)
    short = phrase_codes(words.codes, min(KEY_WORDS, n))
    lowest = short[: len(edges)].copy()
    for i in range(1, n - min(KEY_WORDS, n) + 1):
        np.minimum(lowest, short[i : i + len(edges)], out=lowest)
    new = whole.copy()
    new[1:] &= (lowest[1:] != lowest[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new)
    # A phrase that repeats at once could stretch a path beyond what its ends tell.
    count = np.bincount(np.cumsum(new)[whole] - 1, minlength=len(first)) if len(first) else first
    parts = -(-count // n)
    which = np.repeat(np.arange(len(first)), parts)
    step = n * (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts))
    first, count = first[which] + step, np.minimum(n, count[which] - step)
    return lowest[first], _path_codes(edges, first, count), first, count


def _earliest(codes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every row the smallest ``docs`` of the rows with its code."""
    if not len(codes):
        return docs
    order = np.argsort(codes)
    starts = np.flatnonzero(np.concatenate([[True], codes[order][1:] != codes[order][:-1]]))
    out = np.empty_like(docs)
    out[order] = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.append(starts, len(codes))))
    return out


def _rows(key, code, doc, place, edges, state) -> pa.RecordBatch:
    columns = [key.view(np.int64), code.view(np.int64), doc, place.astype(np.int32), edges.astype(np.int32), state]
    return pa.record_batch([pa.array(c) for c in columns], names=[c.split()[0] for c in _PATH.split(", ")])


def _text_paths(docs: DataFrame, n: int) -> DataFrame:
    """The paths of all texts, without those that need no look at other tasks' texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1), SLICE):
                ids = batch.column(0).slice(start, len(texts)).to_numpy(zero_copy_only=False)
                words = coded_words(texts.fill_null(""), WHITE_SPACE)
                key, code, first, count = _paths(words, n)
                text = words.texts[first]
                doc, place = ids[text], first - np.searchsorted(words.texts, text)
                state = np.where(_earliest(code, doc) < doc, _REPEATED, _WHOLE)
                # Of the paths that branch here, one tells the other tasks so; the rest need no one's answer.
                left = np.flatnonzero(state == _WHOLE)
                left = left[np.argsort(key[left], kind="stable")]
                same = np.concatenate([[False], key[left][1:] == key[left][:-1]])
                group = np.cumsum(~same) - 1
                low = np.minimum.reduceat(code[left], np.flatnonzero(~same)) if len(left) else code[left]
                branching = np.bincount(group, code[left] != low[group]) > 0 if len(left) else same
                state[left[branching[group]]] = _BRANCHING
                alone = state == _REPEATED
                alone[left[branching[group] & same]] = True
                key = np.where(alone, mixed(code + doc.astype(np.uint64), 1), key)
                yield _rows(key, code, doc, place, count, state)

    return docs.filter("doc IS NOT NULL").select("doc", "text").mapInArrow(run, _PATH)


def _settled(paths: DataFrame) -> DataFrame:
    """The paths that are in an earlier document, and those to be compared edge by edge."""
    same_key, same_code = Window.partitionBy("key"), Window.partitionBy("key", "code")
    branches = (F.min("code").over(same_key) < F.max("code").over(same_key)) | (F.min("state").over(same_key) == _BRANCHING)
    repeated = (F.col("state") == _REPEATED) | (F.min("doc").over(same_code) < F.col("doc"))
    judged = paths.withColumn("state", F.when(repeated, _REPEATED).when(branches, _BRANCHING))
    return judged.filter("state IS NOT NULL")


def _with_paths(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Every text with the list of its paths, or null."""
    lists = paths.groupBy("doc").agg(F.collect_list(F.struct("place", "edges", "code", "state")).alias("paths"))
    return texts.join(lists, "doc", "left")


def _listed(batch: pa.RecordBatch, start: int, words: CodedWords, texts: int) -> tuple[np.ndarray, ...]:
    """Row, first edge, number of edges, code and state of the paths listed for some texts of a batch."""
    lists = batch.column("paths").slice(start, texts)
    flat = lists.flatten()
    row = np.repeat(np.arange(texts), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    place, count, code, state = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(4))
    first = np.searchsorted(words.texts, row) + place
    return row, first, count.astype(np.int64), code.astype(np.int64).view(np.uint64), state.astype(str)


def _edge_paths(texts: DataFrame, n: int) -> DataFrame:
    """Branching paths as one path per edge; repeated ones as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("paths").is_valid())
            for start, some in text_slices(batch.column("text"), SLICE):
                ids = batch.column("doc").slice(start, len(some)).to_numpy(zero_copy_only=False)
                words = coded_words(some.fill_null(""), WHITE_SPACE)
                edges, _ = _edges(words, n)
                row, first, count, code, state = _listed(batch, start, words, len(some))
                done = state == _REPEATED
                place = first - np.searchsorted(words.texts, row)
                yield _rows(mixed(code[done] + place[done].astype(np.uint64), 1), code[done], ids[row[done]], place[done], count[done], state[done])
                # Rows that share an id may list places beyond this text.
                fits = ~done & (first + count <= len(edges))
                row, place, first, count = row[fits], place[fits], first[fits], count[fits]
                at = gather_ranges(np.arange(len(edges)), first, count)
                row, place = np.repeat(row, count), np.repeat(place - first, count) + at
                one = np.ones(len(at), np.int64)
                code, doc = _path_codes(edges, at, one), ids[row]
                known = _earliest(code, doc) < doc
                key = np.where(known, mixed(code + doc.astype(np.uint64), 1), code)
                yield _rows(key, code, doc, place, one, np.where(known, _REPEATED, _WHOLE))

    return texts.mapInArrow(run, _PATH)


def repeated_paths(texts: DataFrame, words: int) -> DataFrame:
    """Paths (``doc``, ``place``, ``edges``, ``code``) whose edges all start in a document with a smaller ``doc`` too."""
    asked = _settled(_text_paths(texts, words))
    edges = _edge_paths(_with_paths(texts, asked), words)
    return _settled(edges).filter(F.col("state") == _REPEATED)


def drop_repeated_spans(docs: DataFrame, words: int = 13) -> DataFrame:
    """Each document without the words of passages that a document with a smaller ``doc_id`` has too.

    A passage is ``words`` or more words in a row, cut at white space and
    compared as they are.  All are looked for in the texts as given, so a
    passage also goes if its earlier copy goes.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``: the words that stay, joined by single spaces.

    A null text counts as empty.  Rows with a null id stay whole and are no
    one's source.  Rows that share an id never take words from each other.  An
    empty table gives an empty one; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, some in text_slices(batch.column("text"), SLICE):
                some = some.fill_null("")
                coded = coded_words(some, WHITE_SPACE)
                edges, whole = _edges(coded, words)
                row, first, count, code, _ = _listed(batch, start, coded, len(some))
                # Rows that share an id list each other's paths: only those that say what this text says count.
                fits = first + count <= len(edges)
                row, first, count, code = row[fits], first[fits], count[fits], code[fits]
                true = (_path_codes(edges, first, count) == code) & (coded.texts[first] == row) & whole[first + count - 1]
                change = np.zeros(len(coded.codes) + 1, np.int64)
                np.add.at(change, first[true], 1)
                np.add.at(change, first[true] + count[true] + words - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                n_words = np.bincount(coded.texts, minlength=len(some))
                n_gone = np.bincount(coded.texts[gone], minlength=len(some))
                yield pa.record_batch(
                    [batch.column("doc_id").slice(start, len(some)), pa.array(n_words), pa.array(n_gone), _joined(coded, ~gone, len(some))],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    texts = docs.select("doc_id", F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text"))
    found = _with_paths(texts, repeated_paths(texts, words))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string"
    return found.mapInArrow(run, schema)


def _joined(words: CodedWords, stays: np.ndarray, texts: int) -> pa.Array:
    """Each text's staying words, joined by spaces."""
    begins, sizes, text = words.begins[stays], (words.ends - words.begins)[stays], words.texts[stays]
    last = np.concatenate([text[1:] != text[:-1], [True]])[: len(text)]
    # Each word with the byte after it, which becomes a space, or without it at the end of a text.
    taken = sizes + ~last
    flat = gather_ranges(words.raw, begins, taken)
    ends = np.cumsum(taken)
    flat[ends[~last] - 1] = ord(" ")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text, taken, texts).astype(np.int64))])
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(bounds), pa.py_buffer(flat)).cast(pa.string())
