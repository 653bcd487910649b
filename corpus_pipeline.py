"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left and is written as
Parquet before the next begins, so a stage can be run again alone.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import packing
from tidemark.llm.batches import materialize
from tidemark.llm.byte_pairs import read_ranks
from tidemark.llm.jobs import read_table, tokenizer_file
from tidemark.llm.quality_model import fit_quality, score_quality
from tidemark.llm.simhash import one_of_each_group
from tidemark.llm.substring_dedup import remove_repeats
from tidemark.llm.toxicity import fit_toxicity, without_toxic


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
READ = ("doc_id", "text", "n_chars")


def carries_columns(stage: Stage) -> Stage:
    """Take columns that the stage does not read through it under private names, so that none can clash."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        private = [c if c in READ else f"carried_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*private), tables_dir).toDF(*docs.columns)

    return run_stage


@carries_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return without_toxic(docs, model)


@carries_columns
def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a quality score of at least 0.3."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model, keep=docs.columns).where("predicted = 1").select(docs.columns)


@carries_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Documents without an id are in no group and stay; of rows that share the
    smallest id of one group one stays.
    """
    chosen = one_of_each_group(docs.where("doc_id IS NOT NULL"), shingle_words=3, max_bits=2)
    return chosen.union(docs.where("doc_id IS NULL"))


@carries_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 13 words or more that a smaller id holds; those left empty go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = remove_repeats(docs, window=13, keep=others).where("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024."""
    return packing.pack_documents(docs, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), capacity=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
