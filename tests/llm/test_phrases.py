"""Phrases equal a direct count of all word sequences in small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from clickrank.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least, top):
    totals, counts = Counter(), {}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        seen = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            seen.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, seen in counts.items():
        often = {p: a for p, a in seen.items() if a >= least and len(p) > 1}
        inside = {}
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(a, inside.get(p[i : i + n], 0))
        found = []
        for p, a in often.items():
            if 100 * inside.get(p, 0) >= 80 * a:
                continue
            score, _, left, right = min((2000000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_texts(n=400, seed=3):
    rng = random.Random(seed)
    kinds = ["The", "the", "a", "É", "é", "of", "x", "new", "york", "12"] + [f"w{i}" for i in range(200)]
    fixed = [["new", "york"], ["one", "two", "three", "four", "five"], ["as", "of", "Late"], ["w1"] * 6]
    rows = [(None, None), ("en", ""), ("en", " .,"), ("", "new york " * 40), ("a\nen", "new york " * 30), ("fr", "a b " * 2000)]
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 25)):
            words += rng.choice(fixed) if rng.random() < 0.4 else [rng.choice(kinds[: rng.choice([5, 200])])]
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), "".join(w + rng.choice([" ", " ", "\t", "  ", ", ", ".\n"]) for w in words)))
    return rows


def test_equals_a_direct_count(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, word string").repartition(5)
    for least, top in ((30, 2000), (3, 7)):
        got = sorted(map(tuple, phrases.find_phrases(spark, docs, least, top).collect()))
        assert got == by_hand(rows, least, top)
        assert len(got) > 20
    assert phrases.find_phrases(spark, docs.limit(0)).collect() == []


def test_words_with_one_code_are_drawn_anew(spark, monkeypatch):
    rows = made_up_texts(100)
    docs = spark.createDataFrame(rows, "lang string, text string")
    tried = []
    real = phrases._vocabulary

    def clashing(texts, table, seed):
        tried.append(seed)
        found = real(texts, table, seed)
        return found if seed else found.withColumn("code", found.code * 0)

    monkeypatch.setattr(phrases, "_vocabulary", clashing)
    assert sorted(map(tuple, phrases.find_phrases(spark, docs, 5).collect())) == by_hand(rows, 5, 2000)
    assert tried == [0, 1]
