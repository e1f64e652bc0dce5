"""Hashed character n-gram profiles and bounded training samples for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram_counts(codes: np.ndarray, bits: int, longest: int = 3) -> np.ndarray:
    """Counts of all runs of 1 to `longest` characters, hashed to 2**bits places."""
    counts = np.zeros(1 << bits, dtype=np.int64)
    gram = codes.astype(np.uint32)
    for n in range(1, longest + 1):
        if n > 1:
            gram = gram[:-1] * np.uint32(0x01000193) + codes[n - 1:]
        if len(gram) == 0:
            break
        place = ((gram + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
        counts += np.bincount(place, minlength=1 << bits)
    return counts


def characters(text: str) -> np.ndarray:
    """Code points of a text."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def training_sample(labelled: DataFrame, label: str, id_col: str, rows: int, even: bool) -> DataFrame:
    """About `rows` rows of `labelled`, chosen by a hash of their id.

    With `even`, every label gets the same share, or all it has if that is
    less. Otherwise labels keep their shares. Either way all rows are counted
    first, and the sample depends on ids alone, not on partitions.
    """
    counts = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count("*").alias("n")).collect()}
    share = {k: min(1.0, rows / (len(counts) * n if even else sum(counts.values()))) for k, n in counts.items()}
    limit = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col(label)] if share else F.lit(0.0)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(draw < limit)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, rows: int) -> DataFrame:
    """`docs` with a `label`, for about `rows` labelled ids, evenly from all labels.

    The sample is drawn from the labels alone, so that only its texts leave
    the scan. Its ids are few enough to broadcast at any input size.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label is not null")
    return docs.join(F.broadcast(training_sample(known, "label", "id", rows, even=True)), "id")
