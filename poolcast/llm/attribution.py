"""Token counts of a document's sections from one encoding of the whole document.

Encoding each section alone would cut tokens at its borders and change the
counts. Here the whole text is encoded once, the tokens' spans are laid over
the sections' spans, and a token that crosses a border goes to one section by
an explicit rule. So the counts of the sections always add up to the
document's.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolcast.llm.bpe import PATTERN

RULES = ("first", "most")
COUNTS = (T.StructType().add("n_tokens", T.LongType()).add("section_tokens", T.ArrayType(T.LongType()))
          .add("crossing", T.LongType()))


def attribute(spans: np.ndarray, sections: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens cross a border.

    `spans` holds the ends of the tokens and `sections` the ends of the
    sections, both from 0 without gaps. A crossing token goes to the section
    it starts in (`first`), or to the one that holds most of it, the earlier
    one if equal (`most`).
    """
    starts = np.concatenate([[0], spans[:-1]])
    owner = np.searchsorted(sections, starts, side="right")
    crossing = np.flatnonzero(owner != np.searchsorted(sections, spans - 1, side="right"))
    if rule == "most":
        for i in crossing:
            last = np.searchsorted(sections, spans[i] - 1, side="right")
            borders = np.concatenate([[starts[i]], sections[owner[i]:last], [spans[i]]])
            owner[i] += np.diff(borders).argmax()
    return np.bincount(owner, minlength=len(sections)), len(crossing)


class _Encoder:
    """A vocabulary that is set up once in each Python worker."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self._encoding = ranks, None

    def __reduce__(self):
        return _Encoder, (self.ranks,)

    def ends(self, text: str) -> np.ndarray:
        """Where each token of the text ends, in bytes."""
        if self._encoding is None:
            self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
            self._lengths = np.zeros(max(self.ranks.values()) + 1, dtype=np.int64)
            self._lengths[list(self.ranks.values())] = [len(token) for token in self.ranks]
        return np.cumsum(self._lengths[self._encoding.encode_to_numpy(text, disallowed_special=())])


def section_tokens(spark: SparkSession, rank_file: str, text: str | Column, rule: str = "most") -> Column:
    """A struct of `n_tokens`, `section_tokens` (one count per line) and `crossing` for each text.

    A section is a line with its line feed. A null or empty text has no tokens
    and no sections. `rank_file` has one base64 token and its rank per line.
    """
    if rule not in RULES:
        raise ValueError(f"the rule is one of {RULES}, not {rule!r}")
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shared = spark.sparkContext.broadcast(_Encoder(ranks))

    @F.arrow_udf(COUNTS)
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            totals, sections, crossings = [], [], []
            for value in batch:
                text = value.as_py() or ""
                if not text:
                    totals.append(0), sections.append(np.empty(0, dtype=np.int64)), crossings.append(0)
                    continue
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                ends = np.flatnonzero(data == 10) + 1
                if not len(ends) or ends[-1] != len(data):
                    ends = np.append(ends, len(data))
                spans = shared.value.ends(text)
                counts, crossing = attribute(spans, ends, rule)
                totals.append(len(spans)), sections.append(counts), crossings.append(crossing)
            yield pa.StructArray.from_arrays(
                [pa.array(totals, pa.int64()), pa.array(sections, pa.list_(pa.int64())), pa.array(crossings, pa.int64())],
                ["n_tokens", "section_tokens", "crossing"])

    return count(text)
