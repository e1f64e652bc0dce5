"""Text quality by votes of the nearest labelled documents.

A document becomes a vector of hashed layout terms: runs of character classes
and signs, and how often words and lines come again. Weighted by rarity and
projected on the main directions of a labelled sample (latent semantic
analysis), it is compared with every labelled vector. The most similar ones
vote for their label, each by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolcast.llm.common import WordHasher, text_bytes
from poolcast.llm.grams import characters, gram_counts, labelled_texts

TRAINING_ROWS = 4000  # labelled documents that vote; a vector takes 256 bytes
DIRECTIONS, NEIGHBOURS = 64, 25
_BITS = 11
_REPEATS = 8  # weight of the terms that count repeated words and lines

_CLASSES = np.arange(0x250, dtype=np.uint32)
_CLASSES[[c for c in range(0x250) if chr(c).isalpha()]] = ord("a")
_CLASSES[[c for c in range(0x250) if chr(c).isupper()]] = ord("A")
_CLASSES[[c for c in range(0x250) if chr(c).isdigit()]] = ord("0")


def terms(text: str | None, hasher: WordHasher) -> np.ndarray:
    """Term shares of a whole text; all zero for a text without characters."""
    codes = characters(text or "")
    counts = gram_counts(np.where(codes < len(_CLASSES), _CLASSES[np.minimum(codes, len(_CLASSES) - 1)], ord("a")),
                         _BITS).astype(np.float32)
    words, _, _ = hasher.words(text_bytes(text))
    shares = np.sqrt(counts / max(1, counts.sum()))
    pairs = words[1:] * np.uint64(31) + words[:-1]
    repeats = [np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0,
               1 - len(np.unique(pairs)) / len(pairs) if len(pairs) else 0]
    return np.concatenate([shares, np.sqrt(repeats, dtype=np.float32)])


class QualityModel:
    """Labelled vectors and the projection that made them."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.rarity = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))).astype(np.float32) + 1
        self.centre = (rows * self.rarity).mean(axis=0)
        centred = rows * self.rarity - self.centre
        values, vectors = np.linalg.eigh(centred.T @ centred)
        self.directions = vectors[:, np.argsort(-values)[:DIRECTIONS]].astype(np.float32)
        self.labels = labels.astype(np.float32)
        self.vectors = self.project(rows)

    def project(self, rows: np.ndarray) -> np.ndarray:
        latent = (rows * self.rarity - self.centre) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by similarity."""
        cosines = self.project(rows) @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6) ** 4
        return (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit the projection and keep the vectors of about `rows` labelled documents, evenly from both labels.

    Labels that are null or belong to no document are not used. Without any
    other there is nothing to learn, and no model.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    @F.arrow_udf(T.BinaryType())
    def vectors(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in texts:
            yield pa.array([terms(t.as_py(), hasher).astype(np.float32).tobytes() for t in batch], pa.binary())

    found = labelled_texts(texts, labels, id_col, label_col, rows).select("label", vectors("text").alias("v")).collect()
    if not found:
        return None
    table = np.frombuffer(b"".join(r.v for r in found), dtype=np.float32).reshape(len(found), -1)
    return QualityModel(table, np.array([r.label for r in found]))


def quality_score(spark: SparkSession, model: QualityModel | None, text: str | Column) -> Column:
    """The chance, from 0 to 1, that a text has label 1; 0 without a model. A null text counts as an empty one."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in texts:
            blocks = [shared.value.scores(np.array([terms(t.as_py(), hasher) for t in batch[i:i + 500]]))
                      for i in range(0, len(batch), 500)]
            yield pa.array(np.concatenate(blocks or [np.empty(0)]).astype(np.float64))

    return score(text)
