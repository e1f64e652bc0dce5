"""Near-duplicate documents by SimHash, found through bit counts of fingerprint segments.

A fingerprint is 32 segments of two bits. Counting the ones of each segment
maps it to a point with 32 coordinates from 0 to 2. The Manhattan distance of
two points is never larger than the number of differing bits, so it may rule
out pairs. Points are laid into grids: the axes form eight groups, and of two
points at distance 4 or less at least four groups agree. Each choice of four
groups is one grid, whose cells hold the points that agree there. Within a
cell, a range join on the Manhattan distance proposes pairs, and the
fingerprints confirm them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolcast.llm.common import materialize, text_bytes
from poolcast.llm.components import connected_components

SHINGLE_WORDS = 4
SEED = 42
MOST_BITS = 4  # fingerprints link at so many differing bits
GROUPS = 8
SMALL_CELL = 16  # up to so many members are compared directly
_SEGMENTS = 32
_LOW = 0x5555555555555555  # the lower bit of each segment
_SPACE = re.compile(rb"[\x20\x09-\x0D]+")
_AT_ONCE = 1 << 16  # shingles whose hashes are spread to bits together


def simhash(text: str | None) -> int:
    """Each bit is 1 if it is set in over half of the hashes of a text's word shingles; 0 without words.

    A-Z are lower-cased, repeated shingles count each time, and a text with
    fewer words than a shingle is one shingle.
    """
    data = _SPACE.sub(b" ", text_bytes(text).lower()).strip(b" ")
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 0x20)
    n = max(1, len(gaps) + 2 - SHINGLE_WORDS)
    starts = np.concatenate([[0], gaps[:n - 1] + 1])
    ends = np.concatenate([gaps[SHINGLE_WORDS - 1:], [len(data)]])
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, _AT_ONCE):
        spans = zip(starts[i:i + _AT_ONCE].tolist(), ends[i:i + _AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


@F.arrow_udf(T.LongType())
def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The SimHash of each text as a signed long."""
    for batch in texts:
        yield pa.array(np.array([simhash(t.as_py()) for t in batch], dtype=np.uint64).view(np.int64))


def segment_counts(fingerprint: Column) -> Column:
    """Ones of each two-bit segment, written as that many low bits: 0, 01 or 11.

    So the Manhattan distance of two points is the number of bits in which their longs differ.
    """
    high = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(high).bitwiseAND(F.lit(_LOW))
    both = fingerprint.bitwiseAND(high).bitwiseAND(F.lit(_LOW))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _grids() -> list[int]:
    """For each grid the bits of its axes, as a signed long."""
    edges = [round(g * _SEGMENTS / GROUPS) for g in range(GROUPS + 1)]
    groups = [sum(3 << 2 * s for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(groups, GROUPS - MOST_BITS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _near(a: str, b: str) -> Column:
    """The lower bound first, then the fingerprints themselves."""
    return (_differing(f"{a}.point", f"{b}.point") <= MOST_BITS) & (_differing(f"{a}.print", f"{b}.print") <= MOST_BITS)


def _pairs(x: DataFrame, y: DataFrame, also: Column) -> DataFrame:
    """Near pairs of members `x` and `y` that share a cell."""
    pairs = x.join(y.hint("merge"), (x["cell"] == y["cell"]) & also & _near("x", "y"))
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _links(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints at few differing bits, without pairing the members of a dense cell.

    `prints` has distinct fingerprints `print` with an `id` each. Members of
    small cells are compared with each other. In a dense cell every member is
    first compared with one of them, its hub. Then only members outside the
    hub's component are compared with those of other components.

    Every table here grows with the input, so no join may broadcast one: the
    driver would have to hold it.
    """
    point = segment_counts(F.col("print"))
    cells = F.array(*[F.xxhash64(F.lit(i), point.bitwiseAND(F.lit(mask))) for i, mask in enumerate(_grids())])
    members = prints.select("id", "print", F.explode(cells).alias("cell"))
    dense = materialize(members.groupBy("cell").count().where(F.col("count") > SMALL_CELL).select("cell"), "dense-cells")
    member = F.struct("id", "print", point.alias("point"))
    sparse = members.join(dense.hint("merge"), "cell", "left_anti")
    direct = _pairs(sparse.select("cell", member.alias("x")), sparse.select("cell", member.alias("y")),
                    F.col("x.id") < F.col("y.id")).distinct()

    crowded = materialize(members.join(dense.hint("merge"), "cell").select("cell", member.alias("me")), "dense-members")
    hubs = crowded.groupBy("cell").agg(F.min("me").alias("hub"))
    crowded = materialize(crowded.join(hubs.hint("merge"), "cell").where("me.id <> hub.id"), "members-and-hubs")
    star = crowded.where(_near("me", "hub")).select(F.col("me.id").alias("a"), F.col("hub.id").alias("b")).distinct()
    links = materialize(direct.union(star), "near-links")

    found = connected_components(links)
    placed = crowded.select("cell", "me", F.col("hub.id").alias("hub"))
    for column, source in (("component", "me.id"), ("hub_component", "hub")):
        names = found.select(F.col("id").alias("_id"), F.col("component").alias(column))
        placed = (placed.withColumn("_id", F.col(source)).join(names.hint("merge"), "_id", "left")
                  .withColumn(column, F.coalesce(column, "_id")).drop("_id"))
    placed = materialize(placed.withColumn("outside", F.col("component") != F.col("hub_component")), "placed-members")
    x = placed.where("outside").select("cell", F.col("me").alias("x"), F.col("component").alias("cx"))
    y = placed.select("cell", F.col("me").alias("y"), F.col("component").alias("cy"), F.col("outside").alias("oy"))
    once = (F.col("x.id") < F.col("y.id")) | ~F.col("oy")
    return links.union(_pairs(x, y, (F.col("cx") != F.col("cy")) & once).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of near duplicates of every row of `docs`.

    Returns the id, `fingerprint` (16 lowercase hex digits) and
    `component_id`, the smallest id reachable over links, itself included.
    Null and empty texts have fingerprint zero, which links like any other.
    Rows that share an id share their links. A row without an id is never
    linked, and its `component_id` is null. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), fingerprints(text_col).alias("print"))
    printed = materialize(rows, "fingerprints")
    known = printed.where("id is not null")
    # Equal fingerprints, and the fingerprints of one id, are linked by their smallest ids.
    classes = materialize(known.groupBy("print").agg(F.min("id").alias("id")), "print-classes")
    same_id = (known.join(classes.withColumnRenamed("id", "first").hint("merge"), "print").where("id <> first")
               .select(F.col("id").alias("a"), F.col("first").alias("b")))
    repeated = known.groupBy("id").agg(F.min("print").alias("lo"), F.max("print").alias("hi")).where("lo < hi").select("id")
    links = _links(classes).union(same_id.join(repeated.withColumnRenamed("id", "a").hint("merge"), "a", "left_semi"))
    found = connected_components(links).withColumnRenamed("id", "first")
    grouped = (classes.withColumnRenamed("id", "first").join(found.hint("merge"), "first", "left")
               .select("print", F.coalesce("component", "first").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.col("component"))
    return printed.join(grouped.hint("merge"), "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), component.alias("component_id"))
