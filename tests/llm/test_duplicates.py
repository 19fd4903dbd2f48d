"""Duplicate removal agrees with brute force over all pairs of small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from clickrank.llm import exact_dedup, line_dedup, simhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def group(items, near):
    """Smallest member of each item's group of chained neighbours."""
    root = {x: x for x in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(items):
        for b in items[i + 1 :]:
            if find(a) != find(b) and near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {x: find(x) for x in items}


def near_copies(n=150, seed=5):
    """Made-up documents, most of them copies of a few with words changed."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(50)]
    bases = [[rng.choice(words) for _ in range(rng.randint(0, 120))] for _ in range(6)]
    out = []
    for _ in range(n):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            if text:
                text[rng.randrange(len(text))] = rng.choice(words)
        out.append(rng.choice([" ", "  ", "\n"]).join(text))
    return [None, "", " ", "One", "one", *out]


def test_exact_copies_with_good_and_weak_digest(spark):
    texts = near_copies()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string").repartition(4)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(SPACE.sub(" ", t or ""), []).append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    weak = lambda text: F.substring(F.sha2(text, 256), 1, 1)
    for digest in (exact_dedup.sha256_hex, weak):
        decided = exact_dedup.find_copies(spark, docs, digest)[1].collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in decided} == want
    kept = exact_dedup.drop_copies(spark, docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, w in want.items() if w[2]}


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a  b"), (None, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0) for r in exact_dedup.drop_copies(spark, docs).collect()) == [0, 1]


def test_state_goes_on_with_new_content(spark, tmp_path):
    content, state = str(tmp_path / "content"), str(tmp_path / "state")
    exact_dedup.store_content(spark.createDataFrame([(5, "a"), (6, "b")], "doc_id long, text string"), content)
    exact_dedup.remember(spark, content, state)
    exact_dedup.store_content(spark.createDataFrame([(3, "a")], "doc_id long, text string"), content)
    rows = exact_dedup.remember(spark, content, state).collect()
    assert {(r["keep"]["doc_id"], r["copies"]) for r in rows} == {(3, 2), (6, 1)}


def test_fingerprint_is_the_majority_of_hash_bits():
    import xxhash

    text = "Aa b\tc d e É"
    shingles = [b"aa b c d", b"b c d e", "c d e É".encode()]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    assert simhash.fingerprint(text) == sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(" ") == 0


def test_masks_cover_every_small_difference():
    rng = random.Random(0)
    for radius in (1, 2, 4):
        masks = simhash.covering_masks(radius)
        for _ in range(2000):
            differing = sum(1 << i for i in rng.sample(range(64), radius))
            assert any(not differing & m for m in masks)


def test_near_duplicates_equal_brute_force(spark):
    texts = near_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    prints = [simhash.fingerprint(t or "") for t in texts]
    want = group(list(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(set(want.values())) < len(set(prints))
    for large in (5_000, 2):  # the second deals crowded buckets out again
        got = simhash.near_duplicates(spark, docs, large=large).collect()
        assert {r["doc_id"]: r["component_id"] for r in got} == want
        assert all(r["fingerprint"] == format(prints[r["doc_id"]], "016x") for r in got)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_edit_distance_keys_and_signatures():
    rng = random.Random(2)
    for _ in range(1500):
        a = "".join(rng.choice("abé") for _ in range(rng.randint(4, 12)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            b[rng.randrange(len(b) + 1) : rng.randrange(len(b) + 1)] = rng.choice(["", "a", "b"])
        b = "".join(b)
        for most in (1, 2, 3):
            near = edit_distance(a, b) <= most
            assert line_dedup.within_edits(a, b, most) == near
            if near and min(len(a), len(b)) > most:
                assert line_dedup.line_keys(a, most) & line_dedup.line_keys(b, most)
                bits = line_dedup._signatures([a, b])
                assert np.bitwise_count(bits[0] ^ bits[1]) <= 2 * most


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(4)
    bases = ["".join(rng.choice("abcdefgh ") for _ in range(30)) for _ in range(12)]

    def line():
        x = list(rng.choice(bases))
        for _ in range(rng.randint(0, 2)):
            x[rng.randrange(len(x))] = rng.choice("abcdefgh")
        return "".join(x)

    texts = ["\n".join(rng.choice([line(), "short", ""]) for _ in range(rng.randint(0, 6))) for _ in range(80)] + [None]
    places = [(i, n, x) for i, t in enumerate(texts) for n, x in enumerate((t or "").split("\n")) if len(x) >= 20]
    classes = group(sorted({x for *_, x in places}), lambda a, b: edit_distance(a, b) <= 1)
    first = {}
    for i, n, x in places:
        first.setdefault(classes[x], (i, n))
    gone = {(i, n) for i, n, x in places if first[classes[x]] != (i, n)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for r in line_dedup.drop_repeated_lines(spark, docs).collect():
        lines = (texts[r["doc_id"]] or "").split("\n")
        assert r["text"] == "\n".join(x for n, x in enumerate(lines) if (r["doc_id"], n) not in gone)


def test_a_line_with_one_changed_word_repeats_it(spark):
    """Made-up lines: one word replaced, added or left out, whatever its length."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 10)))
    texts, gone = [], []
    for n in (8, 9, 30, 127, 128, 300):
        for kind in range(4):
            line = [word() for _ in range(n + (kind == 2))]
            at = rng.randrange(len(line))
            changed = [*line[:at], *([], ["internationals"[: 4 + n // 3]], [], line[at : at + 1])[kind], *line[at + 1 :]]
            if kind == 3:  # as many words changed as the line allows, and one more
                allowed = line_dedup.word_edits(n)
                for i in range(allowed):
                    changed[i * n // (allowed + 1)] = "other"
                beyond = [*line]
                for i in range(allowed + 1):
                    beyond[-1 - i * n // (allowed + 2)] = f"more{i}"
                texts += [" ".join(line), " ".join(changed), " ".join(beyond)]
                gone += [0, 1, 0]
            else:
                texts += [" ".join(line), " ".join(changed)]
                gone += [0, int(len(changed) >= 8)]
    # Of few words, one is too much; so is one that is most of its line.
    texts += ["colours of autumn leaves", "colours of summer leaves", "this is the key of my new host " + "x" * 90, "this is the key of my new host " + "y" * 90]
    gone += [0, 0, 0, 0]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["n_dropped"] for r in line_dedup.drop_repeated_lines(spark, docs).collect()}
    assert [got[i] for i in range(len(texts))] == gone


def test_alike_lines_share_a_key_and_have_like_signatures():
    rng = random.Random(7)
    for n in range(3000):
        edits = 1 + n % 3
        a = [rng.choice(["a", "bc", "def", "gh"]) for _ in range(rng.choice([9, 12, 20, 130, 260]))]
        if n % 2:
            b = list(" ".join(a))
            for _ in range(edits):
                at = rng.randrange(len(b))
                b[at : at + rng.randint(0, 1)] = rng.choice(["", " ", "a"])
            b = "".join(b).split()
        else:
            b = list(a)
            for _ in range(line_dedup.word_edits(len(a) - 5)):
                at = rng.randrange(len(b))
                b[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"]])
        if min(len(a), len(b)) >= line_dedup.FEWEST_WORDS:
            shared = line_dedup.word_keys(a, edits) & line_dedup.word_keys(b, edits)
            bits = line_dedup._word_signatures([a, b])
            differing = np.bitwise_count(bits[0] ^ bits[1])
            assert any(differing <= key & 63 for key in shared)
