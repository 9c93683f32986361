"""Named jobs of the text operators over a folder of Parquet tables.

The classifiers learn from three quarters of the documents, chosen by a checksum of the id; the rest is
held out, so that the accuracy of the returned scores can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import (filter_audit, jaccard_join, language_id, licence_scan, line_rules, piece_lattice, quality_votes,
                          repeated_passages, shard_tree, template_leaks, token_files)
from carestar.llm.common import stored


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, units or names."""
    return template_leaks.find_leaks(_read(spark, folder), _read(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by at least 90 %."""
    return jaccard_join.similar_groups(_read(spark, folder), words=3, percent=90)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, by votes of its nearest labelled texts."""
    docs = _read(spark, folder)
    model = quality_votes.fit_quality(docs, _read(spark, folder, "labels").where(~held_out()))
    return quality_votes.score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the line rules for every document."""
    return line_rules.clean_by_line(_read(spark, folder)).select("doc_id", *[c for c in line_rules.FIELDS if c != "clean_text"])


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of 50 words that an earlier one has are removed."""
    return repeated_passages.kept_digest(_read(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by the profiles of the documents that are not held out."""
    docs = _read(spark, folder)
    profiles = language_id.fit_profiles(docs.where(~held_out()))
    return language_id.identify_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licence_scan.scan_licences(_read(spark, folder))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back, and list where each one lies."""
    sections = stored(token_files.token_sections(_read(spark, folder), _tokenizer("word_bpe_49k.json")), "tokens")
    return token_files.read_documents(sections).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with the checksum of the text decoded from them."""
    table = piece_lattice.read_pieces(_tokenizer("piece_bpe_32k.model"))
    encoded = piece_lattice.encode_pieces(_read(spark, folder).select("doc_id", "text"), table)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                          F.sha2(piece_lattice.decoded(encoded, table), 256).alias("decoded_sha256"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document on 16 shards in two regions of two racks, and after one more shard was added."""
    return shard_tree.placement_table(_read(spark, folder), shard_tree.even_tree(regions=2, racks=2, shards=4))


def filter_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes in every order, by language."""
    return filter_audit.audit_filters(_read(spark, folder), _read(spark, folder, "labels"))
