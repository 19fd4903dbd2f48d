"""Token ids equal those of the public libraries, and survive packing and files."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from clickrank.llm import bpe, library_tokens, packing, token_files
from clickrank.llm.parts import PartEncoder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Made up: white space of all kinds, contractions, accents, long runs and a special token's string.
PARTS = ["a", "Th", "nd", " ", "  ", "\n", "\t", "é", "É", "日", "1", "'s", "!!", "\x1c", "\x85", "Σ", "İ", "<|endoftext|>", ".", " the "]


def made_texts(n=300):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 60))) for _ in range(n)]
    return [None, "", " ", "a  b", "th" * 800, " " * 900, "word " * 3000, *texts]


@pytest.fixture(scope="module")
def docs(spark):
    # An extra column with a name that the operators use themselves.
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(made_texts())], "doc_id long, text string, length int").repartition(5)


def library(name):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(f"{TOKENIZERS}/{name}")
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_byte_bpe_equals_tiktoken_and_decodes(docs):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    ranks = load_tiktoken_bpe(path)
    reference = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = bpe.encode_texts(docs, bpe.read_ranks(path)).cache()
    decoded = {r["doc_id"]: bytes(r["decoded"]) for r in bpe.decode_ids(tokens, bpe.read_ranks(path)).collect()}
    digests = {r["doc_id"]: r for r in bpe.round_trip_digests(docs, bpe.read_ranks(path)).collect()}
    got = {r["doc_id"]: r["ids"] for r in tokens.collect()}
    for i, text in enumerate(made_texts()):
        assert got[i] == reference.encode_ordinary(text or "")
        assert decoded[i] == (text or "").encode()
        assert digests[i]["decoded_sha256"] == hashlib.sha256(decoded[i]).hexdigest()


def test_very_long_words_equal_tiktoken():
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    reference = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    encoder = bpe.ByteBpe(bpe.read_ranks(path))
    rng = random.Random(5)
    # Made up: random letters, few letters, one letter, and a repeated stretch.
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)), "a" * 30_001, "=" * 5_000]
    words += ["".join(rng.choices("abéß"[: rng.randint(1, 4)], k=k)) for k in range(60, 700, 9)]
    words.append(words[0][:97] * 50)
    for word in words:
        assert encoder.encode(pa.array([word]))[0].tolist() == reference.encode_ordinary(word)


def test_ids_stay_right_when_parts_are_forgotten():
    rng = random.Random(7)
    encoder = PartEncoder(lambda parts: [list(p.encode()) for p in parts], max_parts=40, max_ids=200)
    for _ in range(60):
        texts = [" ".join(str(int(rng.paretovariate(0.5))) for _ in range(rng.randint(0, 30))) for _ in range(5)]
        ids, bounds = encoder.encode(pa.array(texts))
        assert [bytes(ids[a:b].tolist()).decode() for a, b in zip(bounds, bounds[1:])] == texts


def test_packed_pieces_hold_every_token_once(spark, docs):
    encode = library("word_bpe_49k.json")
    tokenizer = library_tokens.read_tokenizer(f"{TOKENIZERS}/word_bpe_49k.json")
    rows = packing.pack_documents(spark, docs, tokenizer, capacity=64, end_id=0).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    total = 0
    for i, text in enumerate(made_texts()):
        ids = encode(text) + [0]
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), 64)):
            r = pieces.pop((i, piece))
            assert (r["start"], r["ids"], r["ids_crc32"]) == (start, ids[start : start + 64], crc(ids[start : start + 64]))
    assert not pieces
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.02 * total / 64 + 1


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_every_piece_without_gaps(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 100, 2048])
    counts = {n: rng.choice([0, 1, 2, 500]) for n in rng.sample(range(1, capacity + 1), rng.randint(0, 10))}
    ranks, sequences = {}, {}
    for length, first, last, each, sequence, offset in packing.plan_sequences(counts, capacity):
        for rank in range(first, last + 1):
            ranks.setdefault(length, []).append(rank)
            n = rank - first
            sequences.setdefault(sequence + n // each, []).append((offset + n % each * length, length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items() if c}
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
        assert sum(places[-1]) <= capacity


def test_token_files_read_back_in_document_order(spark, docs, tmp_path):
    encode = library("byte_bpe_50k.json")
    tokenizer = library_tokens.read_tokenizer(f"{TOKENIZERS}/byte_bpe_50k.json")
    token_files.write_token_files(docs, tokenizer, 2, str(tmp_path / "files"))
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    start = 0
    for i, text in enumerate(made_texts()):
        ids = encode(text) + [2]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids"], got[i]["ids_crc32"]) == (start, len(ids), ids, crc(ids))
        start += len(ids)


def test_empty_table(spark, docs, tmp_path):
    none = docs.limit(0)
    tokenizer = library_tokens.read_tokenizer(f"{TOKENIZERS}/byte_bpe_50k.json")
    assert packing.pack_documents(spark, none, tokenizer).count() == 0
    token_files.write_token_files(none, tokenizer, 2, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
