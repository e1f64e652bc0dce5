"""Byte-level BPE encoding and decoding with recursive queries inside each task.

A text is cut into pieces by a split pattern. The distinct pieces of a batch
become rows (piece, position, token) of a small in-memory database; a
recursive query joins neighbouring tokens with the merge table and contracts,
per piece, the pair of lowest rank, leftmost first, until no pair is left.
Decoding joins token ids with their bytes and concatenates them in order.

Spark splits the documents over tasks. A task holds one batch and a bounded
store of pieces already encoded, whatever the size of the input.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Split pattern of the byte-level vocabularies this module reads.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MOST_KNOWN = 1_000_000  # pieces whose tokens a task remembers
_QUERY_BYTES = 250_000  # bytes of pieces in one query
_LONG_PIECE = 64

# One step contracts one pair of each piece: the leftmost of the lowest rank. A piece without a pair is done and leaves.
_ENCODE = """
WITH RECURSIVE tokens(piece, ids, done) AS (
    SELECT piece, ids, false FROM bytes_of_pieces
    UNION ALL
    SELECT t.piece, CASE WHEN b.best IS NULL THEN t.ids
                         ELSE list_concat(list_append(t.ids[:(b.best & 65535) - 1], (b.best >> 16)::INTEGER),
                                          t.ids[(b.best & 65535) + 2:]) END, b.best IS NULL
    FROM (FROM tokens WHERE NOT done) t LEFT JOIN (
        SELECT piece, min((merged::BIGINT << 16) | pos) AS best
        FROM (SELECT piece, unnest(ids[:-2]) AS id, unnest(ids[2:]) AS following, generate_subscripts(ids[2:], 1) AS pos
              FROM tokens WHERE NOT done) p
        JOIN merges m ON m.first = p.id AND m.second = p.following
        GROUP BY piece
    ) b ON b.piece = t.piece
)
SELECT piece, ids FROM tokens WHERE done ORDER BY piece
"""

# The same for long pieces, such as a line of dashes, in fewer steps: all pairs of the lowest rank at once. Equal pairs that overlap, as in "aaa", are taken from
# the left, every other one. If the new token could at once join a neighbour at a lower rank (`alone`), only the
# leftmost pair is contracted, because the neighbour comes first then.
_ENCODE_LONG = """
WITH RECURSIVE tokens(piece, pos, id, done) AS (
    SELECT piece, generate_subscripts(ids, 1), unnest(ids), false FROM bytes_of_pieces
    UNION ALL
    SELECT piece, pos, CASE WHEN taken THEN lowest ELSE id END, lowest IS NULL
    FROM (
        SELECT *, lag(taken, 1, false) OVER (PARTITION BY piece ORDER BY pos) AS swallowed
        FROM (
            SELECT *, hit AND (n - coalesce(max(CASE WHEN NOT hit THEN n END) OVER before, 0)) % 2 = 1
                      AND (NOT alone OR count(CASE WHEN hit THEN 1 END) OVER before = 1) AS taken
            FROM (
                SELECT *, coalesce(merged = lowest, false) AS hit
                FROM (
                    SELECT p.*, m.merged, m.alone, min(m.merged) OVER (PARTITION BY piece) AS lowest
                    FROM (
                        SELECT *, lead(id) OVER along AS following, row_number() OVER along AS n
                        FROM tokens WHERE NOT done WINDOW along AS (PARTITION BY piece ORDER BY pos)
                    ) p LEFT JOIN merges m ON m.first = p.id AND m.second = p.following
                )
            )
            WINDOW before AS (PARTITION BY piece ORDER BY pos ROWS UNBOUNDED PRECEDING)
        )
    )
    WHERE NOT swallowed
)
SELECT piece, list(id ORDER BY pos) AS ids
FROM tokens WHERE done GROUP BY piece ORDER BY piece
"""

_DECODE = """
SELECT text, string_agg(hex, '' ORDER BY pos) AS hex
FROM ids_of_texts JOIN vocabulary USING (id) GROUP BY text
"""


class Codec:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self._db = None

    def __reduce__(self):
        return Codec, (self.ranks, self.pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = PATTERN) -> Codec:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def _pairs(self) -> Iterator[int]:
        """First, second and merged token of every way to cut a token into two others, one after the other."""
        for token, merged in self.ranks.items():
            for cut in range(1, len(token)):
                first, second = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if first is not None and second is not None:
                    yield from (first, second, merged)

    def _merges(self) -> pa.Table:
        first, second, merged = np.fromiter(self._pairs(), dtype=np.int32).reshape(-1, 3).T
        early = np.union1d(first[merged < first], second[merged < second])
        return pa.table({"first": first, "second": second, "merged": merged, "alone": np.isin(merged, early)})

    def _database(self) -> duckdb.DuckDBPyConnection:
        if self._db is None:
            self._pieces = regex.compile(self.pattern)
            self._contracted: dict[str, bytes] = {}
            self._byte_ids = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
            vocabulary = pa.table({"id": pa.array(self.ranks.values(), pa.int32()),
                                   "hex": [token.hex() for token in self.ranks]})
            db = duckdb.connect(config={"threads": 1, "memory_limit": "160MB", "temp_directory": ""})
            db.register("merges_in", self._merges())
            db.register("vocabulary_in", vocabulary)
            db.execute("CREATE TABLE merges AS FROM merges_in; CREATE TABLE vocabulary AS FROM vocabulary_in")
            db.unregister("merges_in")
            db.unregister("vocabulary_in")
            self._db = db
        return self._db

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table:
        db = self._database()
        for name, table in tables.items():
            db.register(name, table)
        return db.sql(sql).to_arrow_table()

    def _contract(self, pieces: list[bytes], sql: str) -> list[bytes]:
        """Token ids of each piece, as the bytes of an int32 array."""
        ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        found = self._query(sql, bytes_of_pieces=pa.table({
            "piece": np.arange(len(pieces), dtype=np.int32), "ids": pa.ListArray.from_arrays(ends, ids)}))
        lists = found["ids"].combine_chunks()
        flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32).tobytes()
        ends = 4 * np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
        return [flat[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        if len(self._contracted) + len(pieces) > _MOST_KNOWN:
            self._contracted.clear()
        out, short, long, size = self._contracted, [], [], 0
        for piece in pieces.difference(out):
            data = piece.encode("utf-8", "surrogatepass")
            whole = self.ranks.get(data)
            if whole is not None:
                out[piece] = np.int32(whole).tobytes()
            elif len(data) > _LONG_PIECE:
                long.append((piece, data))
            else:
                short.append((piece, data))
                size += len(data)
            if size >= _QUERY_BYTES:
                out.update(zip((p for p, _ in short), self._contract([d for _, d in short], _ENCODE)))
                short, size = [], 0
        for waiting, sql in ((short, _ENCODE), (long, _ENCODE_LONG)):
            if waiting:
                out.update(zip((p for p, _ in waiting), self._contract([d for _, d in waiting], sql)))
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens; a missing text is empty."""
        self._database()
        found = [self._pieces.findall(text or "") for text in texts]
        tokens = self._encode_pieces(set().union(*found))
        return [np.frombuffer(b"".join(map(tokens.__getitem__, pieces)), dtype=np.int32) for pieces in found]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that each list of token ids stands for."""
        lengths = [len(tokens) for tokens in ids]
        found = self._query(_DECODE, ids_of_texts=pa.table({
            "text": np.repeat(np.arange(len(ids)), lengths), "pos": np.arange(sum(lengths)),
            "id": np.concatenate([np.empty(0, dtype=np.int32), *ids])}))
        out = [b""] * len(ids)
        for text, data in zip(found["text"].to_pylist(), found["hex"].to_pylist()):
            out[text] = bytes.fromhex(data)
        return out


ROUND_TRIP = T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("decoded", T.BinaryType())
_BATCH_CHARS = 500_000


def _runs(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts of about `_BATCH_CHARS` together, so that results leave a task before the next ones are made."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or "")
        if size >= _BATCH_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode_and_decode(spark: SparkSession, codec: Codec, text: str | Column) -> Column:
    """A struct of a text's token `ids` and the bytes `decoded` from those ids.

    A null or empty text has no ids and decodes to no bytes. The vocabulary is
    sent to each executor once; its size is that of the rank file.
    """
    shared = spark.sparkContext.broadcast(codec)

    @F.arrow_udf(ROUND_TRIP)
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = shared.value
        for batch in batches:
            for run in _runs(text.as_py() for text in batch):
                encoded = codec.encode(run)
                ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(encoded))
                yield pa.StructArray.from_arrays([ids, pa.array(codec.decode(encoded), pa.binary())], ["ids", "decoded"])

    return both(text)
