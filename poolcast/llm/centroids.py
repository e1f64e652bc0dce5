"""Centroid clustering of embeddings in whole numbers, by Spark expressions only.

Every component x becomes floor(256 * x), so sums do not depend on their
order and every run gives the same clusters. Each round compares all vectors
with literal centroid arrays and takes the nearest, then sums the components
by cluster. Only those sums, one row per cluster, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolcast.llm.common import materialize

CLUSTERS, ROUNDS, SIZE = 40, 5, 64
SCALE = 256
ROWS_PER_TASK = 2000
_FURTHEST = 1 << 27  # scaled components stop here, so that no squared distance leaves 64 bits
_LONG_MAX = (1 << 63) - 1


def _longs(values: Sequence[int]) -> str:
    return f"array({','.join(f'{v}L' for v in values)})" if values else "cast(array() as array<bigint>)"


def _squares(vector: str) -> Column:
    return F.aggregate(vector, F.lit(0).cast("long"), lambda so_far, x: so_far + x * x)


def nearest(vector: str, squares: str, centroids: Sequence[Sequence[int]]) -> Column:
    """A struct of the squared `distance` to the nearest centroid and its number, `cluster`; ties go to the smaller one.

    `squares` holds the vector's own sum of squares, so that each component costs one multiplication.
    """
    table = F.expr(f"array({','.join(map(_longs, centroids))})")
    lengths = F.expr(_longs([sum(c * c for c in centroid) for centroid in centroids]))

    def option(centroid: Column, number: Column) -> Column:
        products = F.zip_with(vector, centroid, lambda x, c: x * c)
        shared = F.aggregate(products, F.lit(0).cast("long"), lambda so_far, product: so_far + product)
        return F.struct((F.col(squares) + lengths[number] - 2 * shared).alias("distance"), number.alias("cluster"))

    return F.array_min(F.transform(table, option))


def _scaled(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and whole-numbered vectors of the rows whose vector has the right size and only finite components."""
    whole = F.transform(vector_col, lambda x: F.floor(F.greatest(
        F.lit(float(-_FURTHEST)), F.least(F.lit(float(_FURTHEST)), SCALE * x.cast("double")))).cast("long"))
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where((F.size(vector_col) == SIZE) & finite)
            .select(F.col(id_col).alias("id"), whole.alias("v")).withColumn("squares", _squares("v")))


def _starts(scaled: DataFrame, clusters: int) -> list[list[int]]:
    """The vectors with the smallest hashes of their ids; rows without an id come last."""
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    return [list(r.v) for r in scaled.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).collect()]


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Cluster every usable vector; returns the id, cluster, distance, inertia sums and a digest of the centroid.

    Vectors that are null, of another size, or hold a null or non-finite
    component are left out. Repeated rows count each time. With fewer vectors
    than clusters each starts one; without any the result is empty. Scaled
    components beyond 2**27 count as 2**27, and inertia stops at the largest
    64-bit number. Other columns are ignored.
    """
    # A vector takes long to place for its few bytes, so tasks are cut by rows.
    tasks = vectors.count() // ROWS_PER_TASK + 1
    scaled = materialize(_scaled(vectors, id_col, vector_col).repartition(tasks), "scaled-vectors")
    centroids = _starts(scaled, clusters)
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(SIZE)]
    for _ in range(rounds if centroids else 0):
        placed = scaled.select(nearest("v", "squares", centroids)["cluster"].alias("cluster"), "v")
        for row in placed.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
            centroids[row.cluster] = [row[f"s{i}"] // row.n for i in range(SIZE)]
    best = nearest("v", "squares", centroids or [[0] * SIZE])
    placed = materialize(scaled.select("id", best.alias("best")).select("id", "best.*"), "clustered-vectors")
    inertia = [0] * max(1, len(centroids))
    for row in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect():
        inertia[row.cluster] = int(row.d)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids or [[]]]
    by_cluster = F.expr(_longs([min(d, _LONG_MAX) for d in inertia]))
    return placed.select(F.col("id").alias(id_col), "cluster", "distance", by_cluster[F.col("cluster")].alias("cluster_inertia"),
                         F.lit(min(sum(inertia), _LONG_MAX)).cast("long").alias("inertia"),
                         F.lit(digests)[F.col("cluster")].alias("centroid_sha256"))
