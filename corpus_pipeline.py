"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept.  `run` applies all of them
and writes the documents down after every stage, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionspark.llm import line_dedup, mixing, near_duplicates, pieces, quality_rules
from sessionspark.llm.text import read, stage


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_prose(docs)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occurred before."""
    return line_dedup.keep_new_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity from 0.8."""
    return near_duplicates.keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return pieces.encode_texts(docs, pieces.model_path())


STAGES = [
    ("quality rules", quality),
    ("line dedup", new_lines),
    ("near-duplicate groups", distinct_documents),
    ("source mix", source_mix),
    ("piece encoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in `data_dir` after all stages."""
    docs = read(spark, data_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
