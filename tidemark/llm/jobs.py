"""Corpus jobs: each takes ``(spark, tables_dir)`` and returns one row for each input row or piece.

``tables_dir`` holds ``documents``, ``embeddings``, ``pages`` and ``labels``
as Parquet.  Tokenizer files are read from the folder ``tokenizer_dir``, by
default the one that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_pairs, packing, quality_model, toxicity
from tidemark.llm.dataset_manifest import digest_of, fold, prove, record_digest
from tidemark.llm.html_extraction import extract_text, fit_elements
from tidemark.llm.license_scan import scan_licenses
from tidemark.llm.quality_rules import apply_rules
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.substring_dedup import remove_repeats
from tidemark.llm.vector_dedup import near_duplicate_vectors
from tidemark.llm.vector_search import scaled_components, top_k
from tidemark.llm.whitening import whiten, whole_components


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product, for one embedding of fifty."""
    return top_k(scaled_components(read_table(spark, tables_dir, "embeddings")), "vec_id % 50 = 0", k=5)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the quality rules' verdict on every document."""
    return apply_rules(read_table(spark, tables_dir, "documents"))


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages"), fit_elements())


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return byte_pairs.digest_documents(read_table(spark, tables_dir, "documents"), ranks)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from good and unlabelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_model.score_quality(docs, quality_model.fit_quality(docs, read_table(spark, tables_dir, "labels")))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and signatures in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of three-word shingles, grouped where at most two bits differ."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without runs of 13 words that an earlier one holds, as a digest."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"), window=13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents' tokens in as few sequences of 1024 as possible."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), ranks, capacity=1024, end_id=2)


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inclusion proofs of all documents, and whether a copy that lost its line breaks still passes.

    Every second document, by the checksum of its id, is checked as a copy
    without line breaks; those that had any must fail.
    """
    docs = read_table(spark, tables_dir, "documents")
    copy = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    records = docs.select(
        "doc_id", "source", record_digest(*fields, F.col("text")).alias("digest"), record_digest(*fields, copy).alias("claimed")
    )
    proved = prove(records, "digest", group="source", order_by=["doc_id"], keep=["doc_id", "claimed"])
    siblings = F.concat_ws("", F.transform("proof", lambda step: F.concat(step["before"], step["after"])))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", digest_of(siblings).alias("proof_sha256"), fold(F.col("claimed"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 16 leading principal components, each with variance one."""
    return whiten(whole_components(read_table(spark, tables_dir, "embeddings"), "embedding", factor=64, offset=1_000_000), components=16)


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), "embedding", "label", least=0.93)
