"""Text quality by votes of the nearest labelled texts in a latent-semantic space.

A text becomes the frequencies of its three-byte sequences, hashed into FEATURES buckets, weighted
by how rare each bucket is over all texts, and projected onto the main directions of the labelled
texts, with one more coordinate for the share of word pairs that the text repeats. Its score is the share of label 1 among the NEIGHBOURS labelled texts with the highest
cosine, each vote weighted by that cosine. Every text meets every labelled vector, in blocks.

Bucket rarity is counted over all texts. The labelled texts are a sample of at most SAMPLE rows,
taken in the order of a hash of their ids, so what is broadcast has a fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.common import with_columns_first_dropped, words_of

FEATURES = 2048
SAMPLE = 4000
DIRECTIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.7
#: Length of the repetition coordinate of a text made of one repeated pair; the rest has length 1.
REPETITION = 3.0
_BLOCK = 256
_SHIFT = 32 - FEATURES.bit_length() + 1


@dataclass(frozen=True)
class QualityModel:
    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def features(text: bytes | None) -> np.ndarray:
    """How often the text's three-byte sequences fall into each bucket; last, repeated word pairs per thousand."""
    out = np.zeros(FEATURES + 1, np.uint32)
    b = np.frombuffer(text or b"", np.uint8).astype(np.uint32)
    if len(b) >= 3:
        code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        out[:-1] = np.bincount((code * np.uint32(2654435761)) >> np.uint32(_SHIFT), minlength=FEATURES)
    words = words_of(text)
    if len(words) > 1:
        out[-1] = 1000 - 1000 * len(set(zip(words, words[1:]))) // (len(words) - 1)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _weighted(rarity: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts[:, :FEATURES].astype(np.float32)) * rarity)


def _placed(directions: np.ndarray, weighted: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Unit vectors in the latent space plus the repetition coordinate; zero for texts without features."""
    repetition = counts[:, FEATURES:].astype(np.float32) * np.float32(REPETITION / 1000)
    return _unit(np.hstack((_unit(weighted @ directions), repetition)))


def _texts_with_bucket(batches):
    total = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in batch["text"]:
            total += features(text.as_py())[:FEATURES] > 0
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), pa.array(total)], ["bucket", "n"])


def _sampled_counts(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([features(t.as_py()).tobytes() for t in batch["text"]], pa.binary()),
             batch["label"]], ["counts", "label"])


def fit_quality(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on ``labelled`` (``doc_id``, ``quality`` of 0 or 1) and the texts of ``docs`` with those ids.

    Rows without an id or a label are left out. Without any labelled text every score is 0.5.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    seen = {r["bucket"]: r["n"] for r in texts.select("text").mapInArrow(_texts_with_bucket, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    rarity = np.log((1 + max(seen.values(), default=0)) / (1 + np.array([seen.get(i, 0) for i in range(FEATURES)]))) + 0.1
    chosen = (labelled.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
            .mapInArrow(_sampled_counts, "counts binary, label int").collect())
    labels = np.array([r["label"] for r in rows], np.float32)
    counts = np.array([np.frombuffer(r["counts"], np.uint32) for r in rows], np.uint32).reshape(-1, FEATURES + 1)
    rarity = rarity.astype(np.float32)
    x = _weighted(rarity, counts)
    directions = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :DIRECTIONS].astype(np.float32)
    return QualityModel(rarity, directions, _placed(directions, x, counts), labels)


def vote(model: QualityModel, counts: np.ndarray) -> np.ndarray:
    """Scores of texts given as rows of ``features``."""
    if not len(model.labels):
        return np.full(len(counts), 0.5)
    near = _placed(model.directions, _weighted(model.rarity, counts), counts) @ model.vectors.T
    k = min(NEIGHBOURS, len(model.labels))
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64)
    total = weight.sum(axis=1)
    share = (weight * model.labels[best]).sum(axis=1) / np.maximum(total, 1e-12)
    return np.clip(np.where(total > 1e-6, share, model.labels.mean()), 0, 1)


def quality_score(docs: DataFrame, model: QualityModel, text: Column | str = "text") -> Column:
    """The score of each text, 0 to 1; a text too short to have features gets the labels' mean."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for i in range(0, len(texts), _BLOCK):
            out.append(vote(shared.value, np.array([features(t.as_py()) for t in texts[i:i + _BLOCK]])))
        return pa.array(np.concatenate(out), pa.float64())

    return score(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on); columns of those names are replaced."""
    out = with_columns_first_dropped(docs, ["score", "predicted"]).withColumn("score", quality_score(docs, model))
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
