"""Toxic documents by a small convolutional text classifier.

Words are hashed to embeddings; that of a word's beginning is added, so that
its other forms are known too. Filters of several widths slide over the whole
text, each keeps its largest response, and a logistic layer turns the maxima
into a score. Three quarters of all labelled texts teach the network: Spark
deals them into shards, each shard trains a copy of the same first network, and
the changes are averaged. The last quarter calibrates a decision threshold for
each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolcast.llm.common import MemberFilter, WordHasher, materialize, text_bytes

SHARD_ROWS = 4000  # about as many texts train one copy of the network
WIDTHS, FILTERS = (1, 2, 3), 8
_BITS, _SIZE = 18, 8
_SEEN = 3  # a word in fewer training documents has the zero embedding
_EPOCHS, _FEWEST_EPOCHS = 12, 3  # passes over the texts of a lone shard, and of one among many
_MOST_WEIGHT = 5  # of a toxic text in training, where toxic texts are rare
_STEM = 6  # bytes of a word's beginning

# Lower-cases A-Z and turns ASCII digits and punctuation into spaces, so that decorated words stay the same words.
_PLAIN = bytes(c if c >= 128 or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32
               for c in range(256))


def words(text: str | None, hasher: WordHasher) -> np.ndarray:
    """Two embedding numbers for every word of a text: of the word, and of its beginning."""
    data = text_bytes(text).translate(_PLAIN)
    hashes = np.stack([hasher.words(data)[0], hasher.words(data, _STEM)[0] ^ np.uint64(1 << 63)], axis=1)
    return (hashes >> np.uint64(64 - _BITS)).astype(np.int32)


def _lean(seen: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How much likelier than others the texts with a word are toxic, in log odds; near 0 for rare words.

    The more frequent label counts less, so that both weigh the same and a few texts of the rare one prove little.
    """
    share = min(max(share, 1e-3), 1 - 1e-3)
    clean, toxic = (seen - toxic) * min(1, share / (1 - share)), toxic * min(1, (1 - share) / share)
    return np.log(toxic + 2.5) - np.log(clean + 2.5)


class ToxicityModel:
    """Embeddings, filters and output layer; `thresholds` holds one decision threshold per language.

    `seen` and `toxic` count, for each embedding, the texts and the toxic texts with its word. The first place of an
    embedding starts as the word's log odds in them, the others at random.
    """

    def __init__(self, seen: np.ndarray, toxic: np.ndarray, toxic_share: float, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.embeddings = (rng.normal(0, 0.1, (1 << _BITS, _SIZE)) * (seen >= _SEEN)[:, None]).astype(np.float32)
        self.embeddings[:, 0] = _lean(seen, toxic, toxic_share) * (seen >= _SEEN)
        self.filters = [rng.normal(0, 0.3, (w * _SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.offsets = [np.zeros(FILTERS, dtype=np.float32) for _ in WIDTHS]
        self.out = rng.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
        self.bias = np.zeros(1, dtype=np.float32)
        self.thresholds: dict[str | None, float] = {}

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int, weight: float, seed: int = 3) -> None:
        """Go over the texts `epochs` times; a toxic one counts `weight` times as much as another."""
        rng = np.random.default_rng(seed)
        for epoch in range(epochs):
            rate = 0.02 / (1 + epoch * _EPOCHS / epochs / 4)
            for i in rng.permutation(len(texts)):
                self._learn(texts[i], labels[i], rate * (weight if labels[i] else 1))

    def _layers(self) -> list[np.ndarray]:
        return [*self.filters, *self.offsets, self.out, self.bias]

    def changes(self, first: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
        """What differs from `first`, in rows of `_SIZE` numbers: changed embeddings by place, then all layers below 0."""
        moved = self.embeddings - first.embeddings
        places = np.flatnonzero(moved.any(axis=1))
        layers = np.concatenate([(a - b).ravel() for a, b in zip(self._layers(), first._layers())])
        layers = np.pad(layers, (0, -len(layers) % _SIZE)).reshape(-1, _SIZE)
        return np.concatenate([places, -1 - np.arange(len(layers))]), np.concatenate([moved[places], layers])

    def change(self, places: np.ndarray, rows: np.ndarray) -> None:
        """Add rows as `changes` returns them, in any order."""
        self.embeddings[places[places >= 0]] += rows[places >= 0]
        layers = rows[places < 0][np.argsort(-places[places < 0])].ravel()
        for layer in self._layers():
            layer += layers[:layer.size].reshape(layer.shape)
            layers = layers[layer.size:]

    def _pooled(self, text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The largest response of every filter, where it was, and the padded embeddings."""
        rows = np.zeros((len(text) + WIDTHS[-1], _SIZE), dtype=np.float32)
        rows[:len(text)] = self.embeddings[text].sum(axis=1)
        maxima, places = [], []
        for width, kernel, offset in zip(WIDTHS, self.filters, self.offsets):
            n = len(text) + 1
            response = sum(rows[j:j + n] @ kernel[j * _SIZE:(j + 1) * _SIZE] for j in range(width))
            place = response.argmax(axis=0)
            places.append(place)
            maxima.append(np.maximum(response[place, np.arange(FILTERS)] + offset, 0))
        return np.concatenate(maxima), places, rows

    def _learn(self, text: np.ndarray, label: float, rate: float) -> None:
        pooled, places, rows = self._pooled(text)
        push = np.float32(rate * (label - 1 / (1 + np.exp(-(pooled @ self.out + self.bias[0])))))
        back = push * self.out * (pooled > 0)
        self.out += push * pooled - rate * 1e-4 * self.out
        self.bias += push
        for k, (width, place) in enumerate(zip(WIDTHS, places)):
            part = back[k * FILTERS:(k + 1) * FILTERS]
            spans = place[:, None] + np.arange(width)
            inputs = rows[spans].reshape(FILTERS, -1)
            change = (self.filters[k].T * part[:, None]).reshape(FILTERS, width, _SIZE)
            self.filters[k] += (inputs * part[:, None]).T
            self.offsets[k] += part
            inside = spans < len(text)
            for at in text[spans[inside]].T:
                known = self.embeddings[at].any(axis=1)
                np.add.at(self.embeddings, at[known], 0.1 * change[inside][known])

    def score(self, text: np.ndarray) -> float:
        pooled, _, _ = self._pooled(text)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.out + self.bias[0], -30, 30))))

    def calibrate(self, counts: list[tuple[str | None, float, int, int]]) -> None:
        """For each language, take the threshold with the best F1; under 20 toxic texts, that of all languages.

        `counts` has the texts and toxic texts for each language and score, rounded down.
        """
        for lang in (None, *sorted({c[0] for c in counts} - {None, ""})):
            table = np.array([c[1:] for c in counts if lang is None or c[0] == lang], dtype=float)
            cuts, at = np.unique(table[:, 0], return_inverse=True)
            # Texts and toxic texts that reach each cut.
            flagged, hits = (np.cumsum(np.bincount(at, weights=table[:, i])[::-1])[::-1] for i in (1, 2))
            if lang is None or hits[0] >= 20:
                f1 = 2 * hits / np.maximum(1, flagged + hits[0])
                self.thresholds[lang] = float(np.mean(cuts[f1 == f1.max()]))


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.int32).reshape(-1, 2)


def _word_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each embedding, the texts and the toxic texts that have its word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, toxic = np.zeros((2, 1 << _BITS), dtype=np.int64)
            for label, data in zip(batch["label"].to_pylist(), batch["w"].to_pylist()):
                present = np.unique(_numbers(data))
                seen[present] += 1
                toxic[present] += label
            places = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(seen[places]), pa.array(toxic[places])], ["place", "seen", "toxic"])

    found = (texts.select("label", "w").mapInArrow(count, "place long, seen long, toxic long")
             .groupBy("place").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")).toArrow())
    counts = np.zeros((2, 1 << _BITS))
    counts[:, found["place"].to_numpy()] = found["seen"].to_numpy(), found["toxic"].to_numpy()
    return counts[0], counts[1]


def _taught(texts: DataFrame, first: ToxicityModel, n: int, toxic_share: float) -> ToxicityModel:
    """`first` after all `n` texts: each shard of them trains a copy, and each number moves by its mean change.

    An embedding's mean is over the shards that changed it. Rare toxic texts
    weigh more, so that they are not drowned by the others.
    """
    weight = float(np.clip((1 - toxic_share) / max(toxic_share, 1e-9), 1, _MOST_WEIGHT))
    shards = -(-n // SHARD_ROWS)
    epochs = max(_FEWEST_EPOCHS, _EPOCHS // shards)
    shared = texts.sparkSession.sparkContext.broadcast(first)
    columns = [f"c{i}" for i in range(_SIZE)]

    def learn(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("id", "ascending"), ("w", "ascending"), ("label", "ascending")])
        model = deepcopy(shared.value)
        model.learn([_numbers(w) for w in shard["w"].to_pylist()], shard["label"].to_numpy().astype(float), epochs, weight)
        places, rows = model.changes(shared.value)
        return pa.table([pa.array(places), *[pa.array(c.astype(np.float64)) for c in rows.T]], ["place", *columns])

    dealt = texts.select("id", "label", "w", F.pmod(F.xxhash64(F.lit("shard"), "id"), F.lit(shards)).alias("shard"))
    moved = (dealt.groupBy("shard").applyInArrow(learn, "place long, " + ", ".join(f"{c} double" for c in columns))
             .groupBy("place").agg(*[F.avg(c).alias(c) for c in columns]).toArrow())
    model = deepcopy(first)
    model.change(moved["place"].to_numpy(), np.stack([moved[c].to_numpy() for c in columns], axis=1).astype(np.float32))
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          lang_col: str = "lang") -> ToxicityModel | None:
    """Train on three quarters of all labelled documents, chosen by their id, and calibrate on the others.

    Labels that are null or belong to no document are not used; a null text
    counts as an empty one. Without any label left there is nothing to learn,
    and no model.
    """
    @F.arrow_udf(T.BinaryType())
    def numbers(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in texts:
            yield pa.array([words(t.as_py(), hasher).tobytes() for t in batch], pa.binary())

    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label is not null")
    # Only texts that may have a label are shuffled. Labels grow with the documents, so they are never broadcast.
    number = F.xxhash64(F.col("id").cast("string"))  # the same for ids of both integer types
    labelled = MemberFilter(docs.sparkSession, known.select(number.alias("h")), "h")

    @F.arrow_udf(T.BooleanType())
    def may_have_label(hashes: pa.Array) -> pa.Array:
        return pa.array(labelled.may_hold(hashes.to_numpy(zero_copy_only=False)))

    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
             .where(may_have_label(number)).join(known.hint("merge"), "id"))
    teaches = F.pmod(F.xxhash64(F.lit("teaches"), "id"), F.lit(4)) > 0
    found = materialize(texts.select("id", "label", "lang", teaches.alias("teaches"), numbers("text").alias("w")), "labelled-words")
    sizes = {r.teaches: r for r in found.groupBy("teaches").agg(F.count("*").alias("n"), F.avg("label").alias("share")).collect()}
    if not sizes:
        return None
    whole = True in sizes  # otherwise the few texts there are teach, and none is left to calibrate on
    teaching = found.where("teaches") if whole else found
    size = sizes[whole]
    model = _taught(teaching, ToxicityModel(*_word_counts(teaching), size.share), size.n, size.share)
    if whole and False in sizes:
        shared = found.sparkSession.sparkContext.broadcast(model)

        @F.arrow_udf(T.DoubleType())
        def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                yield pa.array([shared.value.score(_numbers(w)) for w in batch.to_pylist()], pa.float64())

        rated = found.where("not teaches").select("lang", "label", (F.floor(score("w") * 1000) / 1000).alias("score"))
        counts = rated.groupBy("lang", "score").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).collect()
        model.calibrate([tuple(r) for r in counts])
    return model


def toxicity_score(spark: SparkSession, model: ToxicityModel | None, text: str | Column) -> Column:
    """The chance, from 0 to 1, that a text is toxic; 0 without a model. A null text counts as an empty one."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in texts:
            yield pa.array([shared.value.score(words(t.as_py(), hasher)) for t in batch], pa.float64())

    return score(text)


def flagged(model: ToxicityModel | None, score: str | Column, lang: str | Column) -> Column:
    """Whether a score reaches the threshold of the text's language, or else that of all languages."""
    lang, score = (F.col(x) if isinstance(x, str) else x for x in (lang, score))
    thresholds = model.thresholds if model else {}
    limit = F.lit(thresholds.get(None, 0.5))
    for name, threshold in thresholds.items():
        if name is not None:
            limit = F.when(lang == name, threshold).otherwise(limit)
    return score >= limit
