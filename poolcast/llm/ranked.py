"""The highest-scoring documents for each of many queries, by NRA over impact-sorted lists.

Documents are cut into slices, and every slice is searched where it lies. In
a slice each query term has a list of its documents, highest impact first.
The lists of a query are read from the top in growing steps. Each document
has a lower score, from what was read, and an upper one, which adds the next
unread impact of every list it was not met in. Reading goes on until no
document outside the best ones can still reach them and their own two scores
are equal. The best scores so far carry over to the task's next slice, so most
lists end early. Only each task's best documents leave it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolcast.llm.common import materialize, text_bytes

BEST = 10
BLOCK_TERMS = 200_000  # query terms that are searched, and sent to the executors, at once
_FIRST_STEP, _GROWTH = 64, 4
_NO_ID = (1 << 63) - 1  # sorts rows without an id last

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = re.compile(_TERM.encode())
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_COUNTS = (T.StructType().add("n", T.LongType()).add("terms", T.ArrayType(T.IntegerType()))
           .add("times", T.ArrayType(T.LongType())))


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The distinct terms of every query, as `item` and `term`."""
    plain = F.translate(text_col, _UPPER, _UPPER.lower())
    return queries.select(F.col(id_col).alias("item"), F.explode(F.regexp_extract_all(plain, F.lit(_TERM), F.lit(0))).alias("term")).distinct()


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """For every document its number of terms `n`, and how often it holds each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(_COUNTS)
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in texts:
            rows = []
            for text in batch:
                found = Counter(map(itemgetter(0), _TERM_BYTES.finditer(text_bytes(text.as_py()).lower())))
                held = found.keys() & known.keys()
                rows.append({"n": found.total(), "terms": [known[t] for t in held], "times": [found[t] for t in held]})
            yield pa.array(rows, pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))]))

    counted = docs.select(F.col(id_col).cast("long").alias("id"), count(text_col).alias("c")).select("id", "c.*")
    return materialize(counted, "term-counts")


class Slice:
    """Documents with an impact-sorted list for each term."""

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, terms: np.ndarray, docs: np.ndarray, vocabulary: int):
        order = np.lexsort((-impacts, terms))
        self.ids, self.docs, self.impacts = ids, docs[order], impacts[order]
        self.begins = np.searchsorted(terms[order], np.arange(vocabulary + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: np.ndarray) -> np.ndarray:
        """The best documents of this slice and of `best`: rows of negative score and id, in order."""
        begins, sizes = self.begins[terms], self.begins[terms + 1] - self.begins[terms]
        low = np.zeros(len(self.ids), dtype=np.int64)
        read, lists = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        done, step = np.zeros_like(sizes), _FIRST_STEP
        while True:
            upto = np.minimum(sizes, step)
            more = upto - done
            of = np.repeat(np.arange(len(terms)), more)
            at = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + (begins + done)[of]
            np.add.at(low, self.docs[at], weights[of] * self.impacts[at])
            read, lists, done = np.concatenate([read, at]), np.concatenate([lists, of]), upto
            unread = done < sizes
            ahead = np.zeros(len(terms), dtype=np.int64)
            ahead[unread] = weights[unread] * self.impacts[(begins + done)[unread]]
            high = low + ahead.sum()
            open_lists = unread[lists]
            np.subtract.at(high, self.docs[read[open_lists]], ahead[lists[open_lists]])
            reached = np.concatenate([-best[:, 0], low])
            least = max(1, np.partition(reached, -BEST)[-BEST]) if len(reached) >= BEST else 1
            rivals = np.flatnonzero(high >= least)
            if (low[rivals] == high[rivals]).all():
                merged = np.concatenate([best, np.stack([-low[rivals], self.ids[rivals]], axis=1)])
                return merged[np.lexsort((merged[:, 1], merged[:, 0]))[:BEST]]
            step *= _GROWTH


def _search(counts: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], vocabulary: int) -> DataFrame:
    """The best documents that each task finds, as `query` (place in `items`), `id` and `score`."""
    documents, words = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(vocabulary, dtype=np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64)
    shared = counts.sparkSession.sparkContext.broadcast([(terms, weight[terms]) for terms in items])

    def best_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = [np.empty((0, 2), dtype=np.int64) for _ in queries]
        for batch in batches:
            if not len(batch):
                continue
            ids, n, terms, times = (batch.column(c) for c in ("id", "n", "terms", "times"))
            docs = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
            length = 10 + (n.to_numpy().astype(object) * 90 * documents // max(1, words)).astype(np.int64)
            tf = times.flatten().to_numpy()
            part = Slice(ids.fill_null(_NO_ID).to_numpy(), 1_000_000_000 * tf // (1000 * tf + 8 * length[docs]),
                         terms.flatten().to_numpy(), docs, vocabulary)
            best = [part.search(terms, weights, so_far) for (terms, weights), so_far in zip(queries, best)]
        for i, rows in enumerate(best):
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), i)), pa.array(rows[:, 1], mask=rows[:, 1] == _NO_ID), pa.array(-rows[:, 0])],
                    ["query", "id", "score"])

    return counts.mapInArrow(best_documents, "query long, id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ten documents with the highest score above 0 for each query: query id, `rank`, document id and `score`.

    Equal scores rank by ascending document id. Null and empty texts hold no
    term: such documents are never found, and such queries find nothing. Rows
    that share a query id are one query with the terms of all. Repeated
    documents each count and may each be found, and a document without an id
    comes after others of its score. Other columns are ignored. Queries are
    searched in blocks of about `BLOCK_TERMS` terms.
    """
    spark = docs.sparkSession
    wanted = materialize(query_terms(queries, query_id_col, query_text_col), "query-terms")
    blocks = wanted.count() // BLOCK_TERMS + 1
    found = spark.createDataFrame([], T.StructType([T.StructField("item", queries.schema[query_id_col].dataType)])
                                  .add("id", T.LongType()).add("score", T.LongType()))
    for block in range(blocks):
        here = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        rows = here.groupBy("item").agg(F.collect_list("term").alias("terms")).collect()
        vocabulary = {t.encode(): i for i, t in enumerate(sorted({t for r in rows for t in r.terms}))}
        if vocabulary:
            counts = _term_counts(docs, vocabulary, id_col, text_col)
            best = _search(counts, [np.array([vocabulary[t.encode()] for t in r.terms]) for r in rows], len(vocabulary))
            names = spark.createDataFrame([(i, r.item) for i, r in enumerate(rows)],
                                          T.StructType().add("query", T.LongType()).add("item", queries.schema[query_id_col].dataType))
            found = found.union(best.join(names, "query").select("item", "id", "score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    return ranked.select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
