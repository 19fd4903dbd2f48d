"""The operators applied to the tables of a data folder, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import (
    bpe,
    exact_dedup,
    library_tokens,
    line_dedup,
    packing,
    phrases,
    quality_ranker,
    quality_rules,
    secret_scan,
    simhash,
    span_dedup,
    token_files,
    whitening,
)
from clickrank.session import work_path
from clickrank.sources.tables import read_table


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids and the text decoded from them, as digests."""
    ranks = bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), ranks)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    tokenizer = library_tokens.read_tokenizer(_tokenizer_file("word_bpe_49k.json"))
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(spark, docs, tokenizer, capacity=2048, end_id=0, keep_ids=False)


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as read back from binary token files written in document order."""
    tokenizer = library_tokens.read_tokenizer(_tokenizer_file("byte_bpe_50k.json"))
    path = work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer, end_id=2, path=path)
    return token_files.read_token_files(spark, path, with_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.judge(docs, quality_rules.learn_rules(docs, read_table(spark, data_dir, "labels")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets found in every document."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a third of the labels is held out for testing it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return quality_ranker.score_held_out(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), held_out)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier line of any document, up to one edit or a changed word."""
    return line_dedup.drop_repeated_lines(spark, read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(spark, read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    _, decided = exact_dedup.find_copies(spark, read_table(spark, data_dir, "documents"))
    return decided.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, and a digest of those left without passages of 13 words or more that an earlier one has."""
    found = span_dedup.drop_repeated_spans(read_table(spark, data_dir, "documents"), words=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 whitened components with the largest variance."""
    return whitening.whitened_embeddings(spark, read_table(spark, data_dir, "embeddings"), components=16)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.find_phrases(spark, read_table(spark, data_dir, "documents"), least=30, top=2000)
