"""From raw documents to a training corpus: five stages, each written before the next one reads it.

Documents without a recognisable language go, one of each group of near duplicates stays, passages that
an earlier document has are cut, documents that hold benchmark items go, and the rest is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import jaccard_join, language_id, piece_lattice, repeated_passages, template_leaks
from carestar.llm.common import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with; texts that have no n-gram in common with any go."""
    profiles = language_id.fit_profiles(docs)
    found = docs.select(F.struct("*").alias("row"), language_id.language(profiles).alias("found"))
    return found.where((F.col("found.lang_pred") != language_id.UNKNOWN) & (F.col("found.score") > 0)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first of each group of documents whose five-word shingles agree by 80 % or more."""
    return jaccard_join.one_of_each_group(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier document has."""
    return repeated_passages.remove_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return template_leaks.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    table = piece_lattice.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_lattice.encode_pieces(docs, table)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
