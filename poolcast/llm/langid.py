"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. One binary classifier per bit reads a
hashed profile of character n-grams. A text goes to the language whose
codeword fits the bits best, where every bit counts by its logistic loss and
by how reliable it was in training. If the second-best codeword fits almost
as well, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolcast.llm.grams import characters, gram_counts, training_sample

UNKNOWN = "und"
TRAINING_ROWS = 4000  # labelled documents that the classifiers are fitted on
_BITS = 12
_LETTER = regex.compile(r"\p{L}")


def profile(text: str) -> np.ndarray:
    """Square roots of the n-gram shares of a whole text: a vector of length 1."""
    counts = gram_counts(characters(text.lower()), _BITS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(classes: int) -> np.ndarray:
    """A matrix of -1 and 1 with a row for each class.

    Up to five classes get every way to split them in two, which is the best
    possible code. More classes get the random code whose closest rows are
    furthest apart.
    """
    if classes <= 5:
        splits = [s for s in product((1, -1), repeat=max(0, classes - 1)) if -1 in s] or [()]
        return np.array([(1, *s) for s in splits], dtype=np.float32).T
    length = int(np.ceil(10 * np.log2(classes)))
    rng = np.random.default_rng(5)
    codes = [rng.choice(np.float32([-1, 1]), (classes, length)) for _ in range(50 if classes <= 1000 else 1)]
    return max(codes, key=lambda c: np.min(length - c @ c.T + 4 * length * np.eye(classes)))


class LanguageModel:
    """Classifiers of the codeword bits, and the codewords."""

    def __init__(self, languages: list[str], profiles: np.ndarray, labels: np.ndarray, steps: int = 300):
        self.languages, self.codes = languages, codewords(len(languages))
        wanted = self.codes[labels]
        self.weights = np.zeros((profiles.shape[1], wanted.shape[1]), dtype=np.float32)
        self.bias = np.zeros(wanted.shape[1], dtype=np.float32)
        share = np.float32(1 / np.bincount(labels, minlength=len(languages)))[labels][:, None]
        share /= share.sum()
        speed = np.zeros_like(self.weights)
        for _ in range(steps):
            push = wanted * share / (1 + np.exp(wanted * self.bits(profiles)))
            speed = 0.9 * speed + profiles.T @ push - 1e-6 * self.weights
            self.weights += 20 * speed
            self.bias += push.sum(axis=0)
        right = (wanted * self.bits(profiles) > 0).mean(axis=0)
        self.trust = np.maximum(right - 0.5, 0.01) / np.maximum(right - 0.5, 0.01).sum()

    def bits(self, profiles: np.ndarray) -> np.ndarray:
        return profiles @ self.weights + self.bias

    def chances(self, profiles: np.ndarray) -> np.ndarray:
        """For each text and language, how well the codeword fits, as shares that sum to 1."""
        bits = self.bits(profiles)[:, None, :]
        loss = (np.logaddexp(0, -bits * self.codes) * self.trust).sum(axis=2) * len(self.trust)
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return fit / fit.sum(axis=1, keepdims=True)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit a model on a sample of about `rows` documents, spread evenly over the languages.

    Rows whose text or language is null, or whose text has no letter, are not
    used. Without any other there is nothing to learn, and no model.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null")

    @F.arrow_udf(T.BinaryType())
    def profiles(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([profile(t.as_py()).tobytes() for t in batch], pa.binary())

    sample = training_sample(known, "lang", "id", rows, even=True).where(F.col("text").rlike(r"\p{L}"))
    found = sample.select("lang", profiles("text").alias("profile")).collect()
    languages = sorted({r.lang for r in found})
    if not found:
        return None
    place = {lang: i for i, lang in enumerate(languages)}
    vectors = np.frombuffer(b"".join(r.profile for r in found), dtype=np.float32).reshape(len(found), -1)
    return LanguageModel(languages, vectors, np.array([place[r.lang] for r in found]))


LANGUAGE = (T.StructType().add("lang_pred", T.StringType()).add("score", T.DoubleType())
            .add("ambiguous", T.BooleanType()))


def identify(spark: SparkSession, model: LanguageModel | None, text: str | Column, margin: float = 0.1) -> Column:
    """A struct of `lang_pred`, `score` (0 to 1) and `ambiguous` for each text.

    A text that is null or has no letter is `und` with score 0 and not
    ambiguous. `ambiguous` is set if the scores of the best two languages
    differ by less than `margin`; the best one is still named. Without a model
    every text is `und`.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(LANGUAGE)
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in texts:
            names = np.full(len(batch), UNKNOWN, dtype=object)
            scores, ambiguous = np.zeros(len(batch)), np.zeros(len(batch), dtype=bool)
            for start in range(0, len(batch), 1000):
                texts_here = batch[start:start + 1000].to_pylist()
                rows = [i for i, t in enumerate(texts_here) if t and _LETTER.search(t)]
                if rows:
                    chances = model.chances(np.array([profile(texts_here[i]) for i in rows]))
                    order = np.sort(chances, axis=1)
                    at = start + np.array(rows)
                    names[at] = np.array(model.languages, dtype=object)[chances.argmax(axis=1)]
                    scores[at] = order[:, -1]
                    ambiguous[at] = order[:, -1] - order[:, -2] < margin if chances.shape[1] > 1 else False
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(ambiguous)],
                                             ["lang_pred", "score", "ambiguous"])

    return predict(text)
