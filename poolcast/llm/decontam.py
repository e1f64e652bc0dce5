"""Benchmark decontamination by template windows.

Numbers, names and units become typed placeholders, so a benchmark question
with other numbers or names keeps its template. Windows of five template words
are joined between documents and benchmark items. A document that holds most
windows of an item, or a long passage of it, is a leak if the placeholders also
agree: the same value in the item must stand for the same value in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolcast.llm.common import MemberFilter, WordHasher, materialize, text_bytes, window_hashes

WINDOW = 5
MIN_COVERAGE = 0.75  # share of an item's windows that a document must hold
MIN_PASSAGE = 13  # consecutive words of an item that are a leak whatever share of the item they are
MIN_CONSISTENCY = 0.5  # placeholder values of the item over distinct pairs of values; 1 if each has one partner

#: Units that become a placeholder after a number.
UNITS = ("mm", "cm", "m", "km", "in", "ft", "mi", "miles", "meters", "metres", "g", "kg", "mg", "t", "lb", "lbs", "oz",
         "ml", "l", "liters", "litres", "s", "sec", "seconds", "min", "minutes", "h", "hours", "days", "weeks", "months",
         "years", "usd", "eur", "dollars", "euros", "cents", "percent", "kmh", "mph")

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
_UNIT_HASHES = np.sort(WordHasher().words(" ".join(UNITS).encode())[0])
# Letters and digits stay, A-Z in lower case; everything else in ASCII separates words.
_PLAIN = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
_IS_DIGIT, _IS_UPPER, _IS_LOWER, _ENDS_SENTENCE = (np.isin(np.arange(256), [ord(c) for c in chars]) for chars in (
    "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", ".!?:|\n"))


def template_forms(text: str | None, hasher: WordHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Readings of a text, each as template words (hashes) and the value behind each placeholder (0 elsewhere).

    A word with a digit is a number, and a unit word after it is a unit. A
    capitalised word may be a name or not, so there are three readings: none is
    a name, those inside a sentence are, or all are. No reading of a word
    depends on text further away, so a passage reads the same in any document.
    """
    data = text_bytes(text)
    words, start, end = hasher.words(data.translate(_PLAIN))
    if not len(words):
        return
    raw = np.frombuffer(data, dtype=np.uint8)
    digits = np.concatenate([[0], np.cumsum(_IS_DIGIT[raw])])
    stops = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[raw])])
    number = digits[end] > digits[start]
    inside = np.concatenate([[False], stops[start[1:]] == stops[end[:-1]]])
    second = np.minimum(start + 1, len(raw) - 1)
    capital = _IS_UPPER[raw[start]] & _IS_LOWER[raw[second]] & (end - start > 1) & ~number
    unit = np.concatenate([[False], number[:-1]]) & np.isin(words, _UNIT_HASHES) & ~number
    plain = np.where(number, _NUMBER, np.where(unit, _UNIT, words))
    for name in (np.zeros(len(words), dtype=bool), capital & inside, capital):
        yield np.where(name, _NAME, plain), np.where(number | name | unit, words | np.uint64(1), np.uint64(0))


_WINDOWS = T.ArrayType(T.StructType().add("at", T.LongType()).add("window", T.LongType())
                       .add("slots", T.ArrayType(T.LongType())))


def _windows(text: str | None, hasher: WordHasher, members: MemberFilter | None) -> list[dict]:
    """Windows with at least two plain words in every reading, and the values behind their placeholders.

    `at` counts the places of such windows; readings of one place share it.
    """
    out, before, places = [], None, None
    for words, values in template_forms(text, hasher):
        hashes = window_hashes(words, WINDOW).view(np.int64)
        if not len(hashes):
            return []
        plain = np.concatenate([[0], np.cumsum(values == 0)])
        usable = plain[WINDOW:] - plain[:-WINDOW] >= 2
        if before is None:
            places = np.cumsum(usable) - 1  # the first reading has the most plain words
        else:
            usable &= hashes != before
        at, before = np.flatnonzero(usable), hashes
        if members is not None:
            at = at[members.may_hold(hashes[at])]
        slots = values[at[:, None] + np.arange(WINDOW)].view(np.int64)
        out += [{"at": a, "window": w, "slots": s} for a, w, s in zip(places[at].tolist(), hashes[at].tolist(), slots.tolist())]
    return out


def _template_windows(df: DataFrame, id_col: str, text_col: str, out: str, members: MemberFilter | None) -> DataFrame:
    @F.arrow_udf(_WINDOWS)
    def windows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        kind = pa.list_(pa.struct([("at", pa.int64()), ("window", pa.int64()), ("slots", pa.list_(pa.int64()))]))
        for batch in texts:
            yield pa.array([_windows(t.as_py(), hasher, members) for t in batch], kind)

    # Places of different texts under one id stay apart.
    base = F.xxhash64(text_col).bitwiseAND(F.lit(-1 << 32))
    rows = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias(out), base.alias("base"), windows(F.col(text_col)).alias("w"))
    return rows.select(out, "base", F.explode("w").alias("w")).select(
        out, (F.col("base") + F.col("w.at")).alias("at"), "w.window", F.col("w.slots").alias(f"{out}_slots"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it leaks.

    Returns the document's id, the item's id, `coverage` (share of the item's
    windows found), `consistency` of the placeholders, and `changed` (whether
    some value differs from the item's). For a document that holds only a
    passage, the last two describe its longest one. Rows with a null id or
    text, and items with fewer than five words or without a window of two plain
    words, never match. Repeated rows count once. Other columns are ignored.
    """
    items = materialize(_template_windows(benchmark, item_col, item_text, "item", None).distinct(), "item-windows")
    members = MemberFilter(docs.sparkSession, items, "window")
    totals = items.groupBy("item").agg(F.countDistinct("at").alias("windows"))
    matches = _template_windows(docs, id_col, text_col, "doc", members).drop("at").join(items, "window")
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("a"), F.col("doc_slots").alias("b")), lambda p: p["a"] != 0)
    # One row per document, item and place before anything is gathered, so a repeated passage adds nothing. Of several
    # matches the one with the fewest changed values counts, then the one with the most values.
    rated = matches.select("doc", "item", "at", pairs.alias("pairs")).select("doc", "item", "at", F.struct(
        F.size(F.filter("pairs", lambda p: p["a"] != p["b"])).alias("changed"), (-F.size("pairs")).alias("fewer"), "pairs").alias("match"))
    once = rated.groupBy("doc", "item", "at").agg(F.min("match")["pairs"].alias("pairs"))

    def consistency(pairs: Column) -> Column:
        values = F.size(F.array_distinct(F.transform(pairs, lambda p: p["a"])))
        return F.when(F.size(pairs) > 0, values / F.size(pairs)).otherwise(1.0)

    # Consecutive places keep the same distance to their rank, so each such distance is one passage.
    rank = F.row_number().over(Window.partitionBy("doc", "item").orderBy("at"))
    passages = once.withColumn("passage", F.col("at") - rank).groupBy("doc", "item", "passage").agg(
        F.count("*").alias("n"), F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"))
    found = passages.groupBy("doc", "item").agg(
        F.sum("n").alias("found"), F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("all"),
        F.max(F.when(consistency(F.col("pairs")) >= MIN_CONSISTENCY, F.struct("n", "pairs"))).alias("longest"))
    coverage = F.col("found") / F.col("windows")
    whole = (coverage >= MIN_COVERAGE) & (consistency(F.col("all")) >= MIN_CONSISTENCY)
    long = F.coalesce(F.col("longest.n") > MIN_PASSAGE - WINDOW, F.lit(False))
    leaks = found.join(totals, "item").where(whole | long).withColumn("pairs", F.when(whole, F.col("all")).otherwise(F.col("longest.pairs")))
    return leaks.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), coverage.alias("coverage"),
                        consistency(F.col("pairs")).alias("consistency"),
                        F.exists("pairs", lambda p: p["a"] != p["b"]).alias("changed"))
