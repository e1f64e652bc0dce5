"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each text becomes the set of its distinct word shingles. Texts with equal sets
form one class, so copies cost nothing further. For each class, `HASHES`
minima are taken over the set; groups of `ROWS` minima are band keys, and
classes that share a band key are candidates. Only the two lowest bits of each
minimum are kept for comparing candidates: 128 minima pack into four longs,
and the share of equal bit pairs, corrected for chance agreement, estimates
the similarity. Pairs that pass the estimate are confirmed exactly.

With 32 bands of 4 rows, a pair at similarity 0.75 shares no band with a
probability of 5e-6, and the estimate's cut lies over 5 standard deviations
below 0.75.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolcast.llm.common import MemberFilter, WordHasher, materialize, mixed, text_bytes, window_hashes
from poolcast.llm.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 75  # links need 100 * intersection >= MIN_PERCENT * union
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
ESTIMATE_CUT = 0.5
SMALL_BUCKET = 16

_rng = np.random.default_rng(20_300_613)
_FACTORS = _rng.integers(0, 2**31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, (HASHES, 1), dtype=np.uint32)
_BLOCK = 2048
_SETS_AT_ONCE = 500  # full sets that a task holds before it hands them on

_SIGNATURE = (T.StructType().add("n_shingles", T.LongType()).add("set_key", T.BinaryType())
              .add("bands", T.ArrayType(T.LongType())).add("packed", T.ArrayType(T.LongType())))


def shingle_set(text: str | None, hasher: WordHasher, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has none.
    """
    hashes, _, _ = hasher.words(text_bytes(text).lower())
    if len(hashes) == 0:
        return hashes
    if len(hashes) < size:
        return mixed(window_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))
    return np.unique(window_hashes(hashes, size))


def _minima(shingles: np.ndarray) -> np.ndarray:
    h = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(h), _BLOCK):
        values = _FACTORS * h[i:i + _BLOCK]
        values += _SHIFTS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _packed(minima: np.ndarray) -> np.ndarray:
    """The two low bits of each minimum, 32 to a long; one row per text."""
    low = (mixed(minima.astype(np.uint64)) & np.uint64(3)).reshape(len(minima), -1, 32)
    return (low << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)


def _band_keys(minima: np.ndarray) -> np.ndarray:
    rows = minima.reshape(-1, BANDS, ROWS).astype(np.uint64)
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), 1))
    for j in range(ROWS):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, j])
    return key.view(np.int64)


def _lists(rows: np.ndarray, filled: np.ndarray) -> pa.Array:
    """The rows as lists of longs, empty where `filled` is false."""
    offsets = np.concatenate([[0], np.cumsum(np.where(filled, rows.shape[1], 0))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows[filled].reshape(-1)))


@F.arrow_udf(_SIGNATURE)
def _sign(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hasher = WordHasher()
    for batch in texts:
        sizes = np.zeros(len(batch), dtype=np.int64)
        minima = np.zeros((len(batch), HASHES), dtype=np.uint32)
        keys = []
        for i, text in enumerate(batch):
            shingles = shingle_set(text.as_py(), hasher)
            sizes[i], minima[i] = len(shingles), _minima(shingles)
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        filled = sizes > 0
        yield pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(keys, pa.binary()), _lists(_band_keys(minima), filled),
             _lists(_packed(minima), filled)], ["n_shingles", "set_key", "bands", "packed"])


def _candidates(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose packed signatures suggest a link."""
    side = {c: classes.select(F.col("class_id").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                              F.col("packed").alias(f"packed_{c}")) for c in "ab"}
    joined = pairs.join(side["a"], "a").join(side["b"], "b")
    return joined.withColumn("estimate", _estimate("packed_a", "packed_b")).where(_plausible()).select("a", "b")


def _estimate(a: str, b: str) -> Column:
    """Similarity from the share of equal bit pairs, less the quarter that agrees by chance."""
    fives = F.lit(0x5555555555555555)
    differing = F.lit(0)
    for i in range(HASHES // 32):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        differing = differing + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(fives))
    return (1 - differing / HASHES - 0.25) / 0.75


def _plausible() -> Column:
    """Sets whose sizes differ too much cannot be linked, whatever they share."""
    return ((F.col("estimate") >= ESTIMATE_CUT)
            & (100 * F.least("n_a", "n_b") >= MIN_PERCENT * F.greatest("n_a", "n_b")))


def _shingle_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The full shingle sets of the wanted ids, as `id` and `shingles`.

    A fixed-size filter spares the other texts, which neither become sets nor
    cross the network.
    """
    members = MemberFilter(docs.sparkSession, wanted, "id")

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def sets(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for ids, texts in batches:
            hit = members.may_hold(ids.to_numpy(zero_copy_only=False))
            for i in range(0, len(hit), _SETS_AT_ONCE):
                some = zip(hit[i:i + _SETS_AT_ONCE], texts[i:i + _SETS_AT_ONCE])
                yield pa.array([shingle_set(t.as_py(), hasher).view(np.int64) if h else None for h, t in some],
                               pa.list_(pa.int64()))

    rows = (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .select("id", sets("id", "text").alias("shingles")))
    found = materialize(rows, "shingle-sets").where("shingles is not null")
    return found.join(wanted, "id", "left_semi")


def _side(sets: DataFrame, name: str) -> DataFrame:
    return sets.select(F.col("id").alias(name), F.col("shingles").alias(f"s_{name}"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that hold on the full shingle sets."""
    shared = F.size(F.array_intersect("s_a", "s_b"))
    union = F.size("s_a") + F.size("s_b") - shared
    return (pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")
            .where(100 * shared >= MIN_PERCENT * union).select("a", "b"))


def _shared_hubs(crowded: DataFrame) -> DataFrame:
    """`crowded` with one hub for all buckets whose hubs lie in one component: the one with the most members."""
    most = (crowded.groupBy("hub_component", "hub").agg(F.count("*").alias("members"))
            .groupBy("hub_component").agg(F.max(F.struct("members", "hub")).alias("top"))
            .select("hub_component", F.col("top.hub").alias("hub")))
    return crowded.select("a", "component", "hub_component").distinct().join(most, "hub_component")


def _pairs_around_hubs(crowded: DataFrame, sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Possible links between different components inside large buckets, without pairing their members.

    `crowded` has the columns hub, a, component and hub_component. Let D(a) be
    the difference between the sets of a member and of its hub. Two sets
    differ by exactly the difference of their D, so a link needs
    |D(a) & D(b)| >= (|D(a)| + |D(b)| - r * (|a| + |b|)) / 2 with
    r = (1 - 0.75) / (1 + 0.75). D(a) also tells whether a member is a
    neighbour of the hub, which is a link by itself. Of two members still to be
    linked, one is no neighbour of the hub, which bounds that overlap from below for
    each member alone. Then the two must meet in a prefix of their D under any
    fixed order. Shingles that the hub lacks come first: they are mostly a
    member's own, so copies of one text with different changes do not meet, or
    meet so late that too little is left to share.
    """
    r = (100 - MIN_PERCENT) / (100 + MIN_PERCENT)
    n_a, n_h = F.size("s_a"), F.size("s_hub")
    apart = F.col("component") != F.col("hub_component")
    near = 100 * (n_a - F.size("own")) >= MIN_PERCENT * (n_h + F.size("own"))
    size = F.size("own") + F.size("missing")
    overlap = (size + F.when(F.col("outside"), -r * (n_a + n_h)).otherwise(r * (n_h - n_a))) / 2
    prefix = F.greatest(F.least(size, size - F.ceil(overlap - 1e-6) + 1).cast("int"), F.lit(0))
    compared = (crowded.join(_side(sets, "a"), "a").join(_side(sets, "hub"), "hub")
                .withColumn("own", F.sort_array(F.array_except("s_a", "s_hub")))
                .withColumn("missing", F.sort_array(F.array_except("s_hub", "s_a")))
                .withColumn("outside", apart & ~near)
                .select("hub", "a", "component", "outside", (apart & near).alias("linked"), n_a.alias("n"),
                        size.alias("size"), F.size("own").alias("own"),
                        F.slice(F.concat("own", "missing"), F.lit(1), prefix).alias("prefix")))
    compared = materialize(compared, "hub-differences")
    entries = (compared.join(classes.select(F.col("class_id").alias("a"), "packed"), "a")
               .select("*", F.posexplode("prefix").alias("at", "shingle")).drop("prefix")
               .withColumn("own_left", F.greatest(F.col("own") - F.col("at") - 1, F.lit(0)))
               .withColumn("missing_left", F.col("size") - F.greatest(F.col("at") + 1, F.col("own"))))
    x, y = entries.where("outside").alias("x"), entries.alias("y")
    # After their first common shingle, two D share at most what is left in both, of either kind.
    most = (1 + F.least(F.col("x.own_left"), F.col("y.own_left"))
            + F.least(F.col("x.missing_left"), F.col("y.missing_left")))
    least = (F.col("x.size") + F.col("y.size") - r * (F.col("x.n") + F.col("y.n"))) / 2
    meets = ((F.col("x.hub") == F.col("y.hub")) & (F.col("x.shingle") == F.col("y.shingle"))
             & (F.col("x.component") != F.col("y.component")) & (most >= least - 1e-6)
             & (_estimate("x.packed", "y.packed") >= ESTIMATE_CUT))
    met = x.join(y, meets).select(F.greatest("x.a", "y.a").alias("a"), F.least("x.a", "y.a").alias("b"))
    return met.union(compared.where("linked").select("a", F.col("hub").alias("b"))).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of the shingle set and group of near duplicates for every row of `docs`.

    Returns the id, `n_shingles`, `component_id` (the smallest id reachable
    over links, itself included) and `kept` (whether the row is the one of its
    group to keep). Two texts are linked when at least 75 % of the union of
    their sets is shared.

    Texts that are null, empty or without words have an empty set and no
    links. Rows that share an id share their links. A row without an id is
    never linked: its `component_id` is null and it is kept. Other columns of
    `docs` are ignored.

    Candidates are gathered in two passes, so that a group of copies never
    becomes all its pairs. First each class is compared with the most central
    class of each of its buckets (one bucket per band key). Then only classes
    that share a bucket and are still in different components are compared:
    directly in buckets of up to `SMALL_BUCKET` classes, and by their
    differences from a hub in larger ones. Buckets whose hubs are in one
    component use the same hub there, so a class that sits in many of them is
    taken apart once.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), _sign(F.col(text_col)).alias("s")).select("id", "s.*")
    signed = materialize(rows, "signatures")
    linkable = signed.where("n_shingles > 0 and id is not null")
    by_set = materialize(linkable.groupBy("set_key").agg(F.min("id").alias("class_id")), "classes")
    firsts = by_set.withColumnRenamed("class_id", "id")
    classes = materialize(linkable.join(firsts, ["set_key", "id"], "left_semi")
                          .select(F.col("id").alias("class_id"), "n_shingles", "packed", "bands"), "class-signatures")

    keys = classes.select("class_id", F.explode("bands").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(keys.join(sizes, "key"), "buckets")
    central = members.groupBy("class_id").agg(F.sum("size").alias("met"))
    hubs = (members.join(central, "class_id").groupBy("key")
            .agg(F.max(F.struct("met", (-F.col("class_id")).alias("low"))).alias("top"))
            .select("key", (-F.col("top.low")).alias("hub")))
    members = materialize(members.join(hubs, "key"), "hub-buckets")
    sets = _shingle_sets(docs, central.select(F.col("class_id").alias("id")), id_col, text_col)

    star = members.where("class_id <> hub").select(F.col("class_id").alias("a"), F.col("hub").alias("b")).distinct()
    links = materialize(_confirmed(_candidates(star, classes), sets), "links")
    found = connected_components(links)

    def placed(df: DataFrame, column: str, out: str) -> DataFrame:
        joined = df.join(found.select(F.col("id").alias(column), F.col("component").alias(out)), column, "left")
        return joined.withColumn(out, F.coalesce(out, column))

    members = materialize(placed(members, "class_id", "component"), "placed-buckets")
    open_keys = (members.where("size > 2").groupBy("key")
                 .agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("key"))
    apart = members.join(open_keys, "key")
    small = apart.where(F.col("size") <= SMALL_BUCKET)
    direct = (small.select("key", F.col("class_id").alias("a"), F.col("component").alias("ca"))
              .join(small.select("key", F.col("class_id").alias("b"), F.col("component").alias("cb")), "key")
              .where("a > b and ca <> cb").select("a", "b"))
    crowded = (apart.where((F.col("size") > SMALL_BUCKET) & (F.col("class_id") != F.col("hub")))
               .select("hub", F.col("class_id").alias("a"), "component").distinct())
    crowded = materialize(placed(crowded, "hub", "hub_component"), "large-buckets")
    around = _pairs_around_hubs(_shared_hubs(crowded), sets, classes)
    more = _confirmed(_candidates(direct.distinct(), classes).union(around).distinct(), sets)

    found = connected_components(links.union(more)).withColumnRenamed("id", "class_id")
    by_set = by_set.join(found, "class_id", "left").select("set_key", F.coalesce("component", "class_id").alias("component"))
    grouped = signed.join(by_set, "set_key", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return grouped.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                          F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
