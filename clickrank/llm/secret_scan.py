"""Find secrets: known patterns, and random-looking strings by two character Markov models.

One model learns which character follows which in random strings, the other in
ordinary identifiers.  A long unbroken string is a secret if the first model
explains it better, by the mean log-likelihood ratio of its characters.
Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts (0: the whole match), and its least length.
BASE_RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Unbroken strings that the models judge.
LONG_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

_SPAN = "struct<start:int,end:int,kind:string,value:string>"


def matches(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost non-overlapping matches as array of struct(start, end, kind, value), in code points.

    The text is read as gaps and matches in turn, whose lengths add up to the
    positions.  Texts without a match are passed over by a plain search.
    """
    walk = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    parts = F.arrays_zip(
        F.regexp_extract_all(text, walk, F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, walk, F.lit(2)).alias("whole"),
        F.regexp_extract_all(text, walk, F.lit(2 + group)).alias("value"),
    )
    none = F.array().cast(f"array<{_SPAN}>")

    def add(seen: Column, p: Column) -> Column:
        start = seen["at"] + F.length(p["gap"])
        end = start + F.length(p["whole"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), p["value"].alias("value"))
        found = F.when(F.length(p["value"]) >= least, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def base_spans(text: Column) -> Column:
    """Matches of all base rules."""
    return F.concat(*(matches(text, *rule) for rule in BASE_RULES))


def labelled_strings(docs: DataFrame, labels: DataFrame, rows: int = 2_000) -> DataFrame:
    """(``string``, ``random``) from at most ``rows`` labelled documents, those with the smallest hashed ids.

    What the base rules find in them is random; the words of the rest are ordinary.
    """
    sample = labels.filter("doc_id IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    text = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").select("text")  # at most ``rows``
    rest = F.col("text")
    for _, pattern, _, _ in BASE_RULES:
        rest = F.regexp_replace(rest, pattern, " ")
    secrets = text.select(F.explode(F.transform(base_spans(F.col("text")), lambda s: s["value"])).alias("string"), F.lit(True).alias("random"))
    words = text.select(F.explode(F.regexp_extract_all(rest, F.lit("([A-Za-z_]{4,})"), F.lit(1))).alias("string"), F.lit(False).alias("random"))
    return secrets.union(words)


def _codes(string: Column) -> Column:
    """Each character's place in the alphabet, from 1; 0 for any other."""
    return F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def train(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of every transition, from labelled (``string``, ``random``) rows.

    Only the counts of character pairs leave the executors.  Characters
    that neither kind has tell nothing, so rules of dashes are no secrets.  Without samples of both kinds all ratios are 0,
    and the models add nothing.
    """
    size = len(ALPHABET) + 1
    codes = strings.select("random", _codes(F.col("string")).alias("c")).filter(F.size("c") > 1)
    pairs = F.zip_with(F.slice("c", F.lit(1), F.size("c") - 1), F.slice("c", F.lit(2), F.size("c") - 1), lambda a, b: a * size + b)
    counts = codes.select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count().collect()
    if len({r["random"] for r in counts}) < 2:
        return [0.0] * size * size
    share = {}
    for kind in (True, False):
        seen = [0] * size * size
        for r in counts:
            if r["random"] == kind:
                seen[r["pair"]] = r["count"]
        after, before = ([sum(seen[i::size]) for i in range(size)], [sum(seen[i : i + size]) for i in range(0, size * size, size)])
        # Rare transitions lean on how common the second character is, and that a little on an equal share.
        common = [0.99 * n / sum(after) + 0.01 / size for n in after]
        share[kind] = [(n + size * common[i % size]) / (before[i // size] + size) for i, n in enumerate(seen)]
    return [math.log(r / o) for r, o in zip(share[True], share[False])]


def mean_ratio(string: Column, ratios: Sequence[float]) -> Column:
    """Mean log-likelihood ratio of a string's transitions."""
    size = len(ALPHABET) + 1
    table = F.lit(list(ratios))
    codes = _codes(string)
    n = F.length(string) - 1
    each = F.zip_with(F.slice(codes, F.lit(1), n), F.slice(codes, F.lit(2), n), lambda a, b: F.get(table, a * size + b))
    return F.aggregate(each, F.lit(0.0), lambda a, b: a + b) / n


def scan(docs: DataFrame, ratios: Sequence[float], least: float = 0.5) -> DataFrame:
    """Add ``base`` and ``added``, arrays of spans, to documents, in order of start and kind.

    Added spans are long strings outside all base spans whose mean ratio is at
    least ``least``.  A null or empty text has none.  Rows are scanned one by
    one, so repeated rows and ids come back as they are.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rank = lambda s: F.array_position(F.array(*(F.lit(k) for k, *_ in BASE_RULES)), s["kind"])
    ordered = F.array_sort(base_spans(text), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise((rank(a) - rank(b)).cast("int")))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    strings = matches(text, "random", LONG_STRING)
    return docs.withColumn("base", ordered).withColumn(
        "added", F.filter(strings, lambda s: apart(s) & (mean_ratio(s["value"], ratios) >= least))
    )


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column, sign: str = "[secret]") -> Column:
    """The text with every span replaced; spans that overlap are replaced as one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def add(seen: Column, s: Column) -> Column:
        gap = F.substr(text, seen["at"] + 1, F.greatest(s["start"] - seen["at"], F.lit(0)))
        sign_too = F.when(s["start"] >= seen["at"], F.lit(sign)).otherwise("")
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.concat(seen["out"], gap, sign_too).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(ordered, start, add, lambda seen: F.concat(seen["out"], F.substr(text, seen["at"] + 1)))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def secret_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: how many spans each base rule found, their digest, and all spans as text."""
    ratios = train(labelled_strings(docs, labels))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    everything = F.array_sort(F.concat("base", "added"), lambda a, b: a["start"] - b["start"])
    return scan(docs.select("doc_id", "text"), ratios).select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind, *_ in BASE_RULES),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(everything).alias("spans"),
    )


def mask_secrets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents with their secrets masked; ``n_chars``, if there, follows the text."""
    found = scan(docs.select(F.struct("*").alias("doc"), F.col("text")), train(labelled_strings(docs, labels)))
    masked = found.select("doc", mask(F.col("text"), F.concat("base", "added")).alias("text"), (F.size("base") + F.size("added") > 0).alias("hit"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(F.col("hit"), F.length("text").cast(kind)).otherwise(F.col("doc.n_chars"))
    return masked.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
