"""Fingerprints of documents as sums of vectors hashed from their paragraphs.

A fingerprint has two parts, both summed over paragraphs modulo 2**32. The
identity part adds 32 uniform 16-bit numbers hashed from each paragraph. The
likeness part adds a signed count sketch of the paragraph's six-byte runs in
128 places. So the order of paragraphs does not matter, equal collections of
paragraphs have equal fingerprints, and a paragraph is inserted or deleted by
adding or subtracting its own fingerprint. The cosine of two likeness parts
estimates how much text two documents share.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T

IDENTITY, LIKENESS = 32, 128
_GAP = bytes(6)  # between paragraphs, so that no run of six bytes crosses from one to the next


def fingerprint_lanes(text: str | None) -> np.ndarray:
    """The fingerprint of a text as numbers; paragraphs end at line feeds, and empty ones count too."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(IDENTITY + LIKENESS, dtype=np.uint32)
    hashed = b"".join(xxhash.xxh3_128_digest(p, seed) for p in data.split(b"\n") for seed in range(IDENTITY // 8))
    identity = np.frombuffer(hashed, dtype=np.uint16).reshape(-1, IDENTITY).sum(axis=0, dtype=np.uint32)
    codes = np.frombuffer(data.replace(b"\0", b"\1").replace(b"\n", _GAP) + bytes(7), dtype=np.uint8)
    starts = codes[:-7] > 0
    twos = codes[:-1].astype(np.uint64) | codes[1:].astype(np.uint64) << np.uint64(8)
    sixes = twos[:-6] | twos[2:-4] << np.uint64(16) | twos[4:-2] << np.uint64(32)
    place = (sixes[starts] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)
    counts = np.bincount(place.astype(np.int64), minlength=2 * LIKENESS)
    return np.concatenate([identity, (counts[::2] - counts[1::2]).astype(np.uint32)])


def _packed(lanes: np.ndarray) -> str:
    return base64.b64encode(lanes.astype("<u4").tobytes()).decode()


def _unpacked(fingerprints: pa.Array) -> np.ndarray:
    """One row of numbers per fingerprint; a null one stands for no text."""
    empty = bytes(4 * (IDENTITY + LIKENESS))
    data = b"".join(empty if f is None else base64.b64decode(f) for f in fingerprints.to_pylist())
    return np.frombuffer(data, dtype="<u4").reshape(-1, IDENTITY + LIKENESS)


@F.arrow_udf(T.StringType())
def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprint of each text, as base64. A null or empty text has that of no paragraphs."""
    for batch in texts:
        yield pa.array([_packed(fingerprint_lanes(t.as_py())) for t in batch], pa.string())


@F.arrow_udf(T.StringType())
def inserted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Fingerprint of a document after the paragraphs of a second fingerprint are added."""
    for a, b in batches:
        yield pa.array([_packed(x) for x in _unpacked(a) + _unpacked(b)], pa.string())


@F.arrow_udf(T.StringType())
def deleted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Fingerprint of a document after the paragraphs of a second fingerprint are taken away."""
    for a, b in batches:
        yield pa.array([_packed(x) for x in _unpacked(a) - _unpacked(b)], pa.string())


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How much text each pair of fingerprints shares, from 0 to 1; one fingerprint in each row."""
    x, y = (v[:, IDENTITY:].astype(np.int32).astype(np.float64) for v in (a, b))
    cosine = (x * y).sum(axis=1) / np.maximum(np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)), 1e-9)
    return np.where((a == b).all(axis=1), 1.0, np.clip(cosine, 0, 1))


@F.arrow_udf(T.DoubleType())
def likeness(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """How much text two fingerprinted documents share, from 0 to 1; equal fingerprints give 1."""
    for a, b in batches:
        yield pa.array(_alike(_unpacked(a), _unpacked(b)))


_COMPARISON = (T.StructType().add("fingerprint", T.StringType()).add("edited_fingerprint", T.StringType())
               .add("near_edited", T.DoubleType()).add("near_other", T.DoubleType()))


@F.arrow_udf(_COMPARISON)
def compared(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Fingerprints of a text and of its edited version, and how alike the text is to that and to a third text.

    All of it takes one pass, so that no text crosses to Python twice.
    """
    for batch in batches:
        text, edited, other = (np.array([fingerprint_lanes(t.as_py()) for t in texts]).reshape(-1, IDENTITY + LIKENESS)
                               for texts in batch)
        yield pa.StructArray.from_arrays(
            [pa.array([_packed(x) for x in text], pa.string()), pa.array([_packed(x) for x in edited], pa.string()),
             pa.array(_alike(text, edited)), pa.array(_alike(text, other))], [f.name for f in _COMPARISON])
