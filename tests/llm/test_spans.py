"""Repeated passages are removed as a direct search over all windows of words removes them."""

from __future__ import annotations

import random

from clickrank.llm import span_dedup


def by_hand(texts, n):
    """What stays of made-up texts, by looking at every window."""
    words = {i: (t or "").encode().split() for i, t in texts}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][at : at + n]), i)
    out = {}
    for i, w in words.items():
        gone = {at + k for at in range(len(w) - n + 1) if first[tuple(w[at : at + n])] < i for k in range(n)}
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def made_up_texts(seed):
    """Texts with passages taken from each other, few different words, and one phrase over and over."""
    rng = random.Random(seed)
    kinds = [f"w{i}" for i in range(rng.choice([3, 40, 2000]))]
    passages = [[rng.choice(kinds) for _ in range(rng.randint(5, 60))] for _ in range(5)]
    texts = [None, "", " \t", "one", "é x " * 40, "a b " * 30, "a b " * 25]
    for _ in range(120):
        text = []
        for _ in range(rng.randint(0, 5)):
            text += rng.choice(passages) if rng.random() < 0.6 else [rng.choice(kinds) for _ in range(rng.randint(1, 30))]
        texts.append(rng.choice([" ", "\n", " \r\n"]).join(text))
    ids = list(range(-3, len(texts) - 3))
    rng.shuffle(ids)
    return list(zip(ids, texts))


def test_equals_direct_search(spark):
    for seed, n in ((1, 13), (2, 13), (3, 13), (4, 5), (5, 2)):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
        got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in span_dedup.drop_repeated_spans(docs, n).collect()}
        want = by_hand(texts, n)
        assert {i: g for i, g in got.items() if g != want[i]} == {}
        assert len(got) == len(want) and any(g[1] for g in got.values())


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(None, passage, 1), (None, None, 1), (5, passage, 2), (5, passage, 2), (5, "x " + passage, 2), (5, None, 3), (9, "x y " + passage, 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, paths int")
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"], r["text"]) for r in span_dedup.drop_repeated_spans(docs).collect())
    assert got == sorted([(0, 20, 0, passage), (0, 0, 0, ""), (5, 20, 0, passage), (5, 20, 0, passage), (5, 21, 0, "x " + passage), (5, 0, 0, ""), (9, 22, 20, "x y")])
    assert span_dedup.drop_repeated_spans(docs.limit(0)).collect() == []


def test_a_very_long_text_and_its_copy(spark):
    text = " ".join(str(i * i % 9973) for i in range(200_000))
    docs = spark.createDataFrame([(1, text), (2, "new " + text + " end")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in span_dedup.drop_repeated_spans(docs).collect()}
    assert got == {1: text, 2: "new end"}
