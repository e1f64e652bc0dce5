"""Helpers shared by the corpus jobs: written intermediates, splits, shingles and fixed-size id filters."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolcast.session import fresh_folder

_BITS_PER_BUCKET = 32_768  # size of one bitmap of Spark's bitmap functions
_FILTER_BUCKETS = 512  # buckets of an id filter: 16.8 million bits, 2 MB at any input size


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds one Parquet table per name."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder of the shared working folder and read it back.

    This cuts the lineage: a lost executor costs only its running tasks, and a
    plan that uses the result twice computes it once.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """`name`, with as many underscores before it as no column of `df` has; case does not count."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the given fold: crc32 of its id as text, modulo `folds`."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class WordHasher:
    """Hashes all words of a text at once.

    A word's hash is a polynomial over its bytes modulo 2**64, cut out of a
    running sum over the text, so no word is handled on its own.
    """

    def __init__(self):
        self._powers = self._inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self._powers):
            size = max(size, 2 * len(self._powers), 1 << 16)
            steps = np.empty((2, size), dtype=np.uint64)
            steps[0], steps[1] = _BASE, pow(_BASE, -1, 2**64)
            steps[:, 0] = 1
            self._powers, self._inverses = np.multiply.accumulate(steps, axis=1)

    def words(self, data: bytes, most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte and end of every run of bytes that are not ASCII white space.

        With `most`, only so many first bytes of each word count.
        """
        raw = np.frombuffer(data, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
        start, end = edges[::2], edges[1::2]
        if most:
            end = np.minimum(end, start + most)
        self._grow(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * self._powers[:len(raw)], out=sums[1:])
        return mixed((sums[end] - sums[start]) * self._inverses[start]), start, end


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text is empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of `size` consecutive word hashes, in order; empty for shorter inputs."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[j:j + n]
    return mixed(total)


class MemberFilter:
    """Fixed-size bitmap over 64-bit values: absent values mostly fail, present ones never do.

    It only spares work. Whatever passes is still joined exactly, so a filter
    that fills up on a huge input costs time and changes no result.
    """

    def __init__(self, spark: SparkSession, values: DataFrame, column: str):
        position = F.pmod(F.col(column), F.lit(_FILTER_BUCKETS * _BITS_PER_BUCKET))
        rows = (values.where(F.col(column).isNotNull())
                .groupBy(F.floor(position / _BITS_PER_BUCKET).alias("bucket"))
                .agg(F.bitmap_construct_agg(position % _BITS_PER_BUCKET).alias("bits")).collect())
        bits = np.zeros((_FILTER_BUCKETS, _BITS_PER_BUCKET // 8), dtype=np.uint8)
        for r in rows:
            bits[r.bucket] = np.frombuffer(r.bits, dtype=np.uint8)
        self._shared = spark.sparkContext.broadcast(bits.reshape(-1))

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        """For each int64 value, False if it is certainly absent."""
        bits = self._shared.value
        position = np.mod(values.astype(np.int64), _FILTER_BUCKETS * _BITS_PER_BUCKET)
        return (bits[position >> 3] >> (position & 7).astype(np.uint8)) & 1 == 1
