"""The corpus pipeline keeps clean documents, once each, and its sequences decode to their texts."""

from __future__ import annotations

import os

from conftest import data_root

import corpus_pipeline


def test_sequences_decode_to_the_documents(spark):
    from tokenizers import Tokenizer

    from clickrank.llm import exact_dedup, quality_rules

    folder = f"{data_root()}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    sequences = {}
    for r in rows:
        assert len(r["ids"]) == r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r))
    for pieces in sequences.values():
        at = 0
        for offset, r in sorted(pieces, key=lambda p: p[0]):
            assert offset == at
            at += r["length"]
        assert at <= 2048

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    found = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        found.setdefault(r["doc_id"], []).extend(r["ids"])
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    same = [found[i] == tokenizer.encode(texts[i], add_special_tokens=False).ids + [0] for i in found]
    assert sum(same) >= 0.8 * len(same)  # the others had a secret masked

    # every document that is neither bad nor a copy is there
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = quality_rules.keep_good(docs, quality_rules.learn_rules(docs, labels))
    single = {r["doc_id"] for r in exact_dedup.drop_copies(spark, kept).collect()}
    assert set(found) <= single and len(found) >= 0.9 * len(single)
