"""Global-order operators that never move all rows into one task.

A window with no PARTITION BY (`row_number() OVER (ORDER BY ...)`) sends the
whole table to a single task. Here the table is range-partitioned on the
order keys instead (Spark samples the keys, so slices stay balanced even when
values cluster), sorted within each slice and checkpointed to the shared
checkpoint folder. Only one number per slice (its row count or maximum)
reaches the driver; those are combined into per-slice offsets that are applied
back from a constant array, with no further shuffle or search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolcast.session import sized, workspace

_ROWID = "_rowid"
_SLICE = "_slice"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _slices(df: DataFrame, order: list[Column | str], slices: int | None) -> DataFrame:
    workspace(df.sparkSession)
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn(_ROWID, F.monotonically_increasing_id())
    ranged = ranged.withColumn(_SLICE, F.shiftright(F.col(_ROWID), _LOCAL_BITS))
    return ranged.checkpoint(eager=True)


def _by_slice(values: dict[int, int]) -> Column:
    """The value of the row's slice (null if it has none), read from one constant array by position."""
    listed = ",".join(str(values.get(s, "")) for s in range(max(values, default=-1) + 1))
    return F.get(F.split(F.lit(listed), ",").try_cast("array<bigint>"), F.col(_SLICE).cast("int"))


def number_rows(df: DataFrame, order: list[Column | str], out: str, start: int = 1,
                slices: int | None = None) -> DataFrame:
    """Add `out`: consecutive integers from `start` following `order`.

    `order` must be a total order (unique keys) for the numbers to be stable.
    """
    ranged = _slices(df, order, slices)
    counts = {r[_SLICE]: r["n"] for r in ranged.groupBy(_SLICE).agg(F.count("*").alias("n")).collect()}
    offsets, running = {}, start
    for s in sorted(counts):
        offsets[s] = running
        running += counts[s]
    local = F.col(_ROWID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    number = (_by_slice(offsets) + local).cast("int")
    return ranged.withColumn(out, number).drop(_ROWID, _SLICE)


def max_before(df: DataFrame, order: list[Column | str], value: str, out: str,
               slices: int | None = None) -> DataFrame:
    """Add `out`: the greatest `value`, an integer or an instant, among rows strictly earlier in `order`."""
    ranged = _slices(df, order, slices)
    instant = dict(ranged.dtypes)[value] == "timestamp"
    # Instants travel as microseconds, which no local clock change can shift.
    number = F.unix_micros(value) if instant else F.col(value)
    maxima = {r[_SLICE]: r["m"] for r in ranged.groupBy(_SLICE).agg(F.max(number).alias("m")).collect()}
    earlier, best = {}, None
    for s in sorted(maxima):
        if best is not None:
            earlier[s] = best
        m = maxima[s]
        if m is not None and (best is None or m > best):
            best = m
    w = Window.partitionBy(_SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.max(value).over(w)
    before_slice = F.timestamp_micros(_by_slice(earlier)) if instant else _by_slice(earlier)
    return ranged.withColumn(out, F.greatest(within, before_slice)).drop(_ROWID, _SLICE)


def rank_with_gaps(df: DataFrame, score: str, out: str, by: list[str] | None = None) -> DataFrame:
    """Add `out` = 1 + rows (within `by`) with a strictly greater `score`: 1, 1, 3.

    Computed from the score histogram, which has one row per distinct score
    (per `by` group). It is stored first, so a small one is broadcast and the
    rows are not shuffled by score.
    """
    by = list(by or [])
    hist = df.groupBy(*by, score).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*by).orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(*by, score, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(out))
    return df.join(sized(ranks, "ranks"), [*by, score], "left")
