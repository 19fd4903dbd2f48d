"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns a table,
which is written and read again, so a lost executor costs part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickrank.llm import exact_dedup, library_tokens, packing, quality_rules, secret_scan, simhash
from clickrank.session import work_path
from clickrank.sources.tables import read_table


def drop_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality_rules.keep_good(docs, quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(spark, docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts; no document goes."""
    return secret_scan.mask_secrets(docs, read_table(spark, sf_dir, "labels"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every document into token ids and place them in sequences of 2048."""
    tokenizer = library_tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack_documents(spark, docs, tokenizer, capacity=2048, end_id=0)


STAGES = [
    ("quality rules", drop_bad_quality),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns the placed pieces with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"pipeline-{i}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
