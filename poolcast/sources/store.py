"""Stored tables of the pool as versioned Parquet snapshots.

Parquet has no transactions, and overwriting a folder while a plan still
reads from it destroys the data. So every write lands in a new folder, and a
small manifest entry, written last, makes it current. Several tables written
by one publish call become current together, and a refused or failed write
leaves the previous versions readable. One writer at a time is assumed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolcast import schemas

_MANIFEST = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
])
_PART = "part"


class TableStore:
    """Named tables under `root`, each a list of Parquet folders per version."""

    def __init__(self, spark: SparkSession, root: str, schemas_by_name: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas.STORED if schemas_by_name is None else schemas_by_name)
        self._current: dict[str, tuple[int, list[str]]] | None = None

    # ---- manifest -----------------------------------------------------------

    def _manifest_dir(self) -> str:
        return os.path.join(self.root, "_manifest")

    def _load(self) -> dict[str, tuple[int, list[str]]]:
        if self._current is None:
            newest = F.max(F.struct("version", "paths")).alias("newest")
            try:
                rows = (self.spark.read.schema(_MANIFEST).option("recursiveFileLookup", "true")
                        .json(self._manifest_dir()).groupBy("table_name").agg(newest).collect())
            except AnalysisException:
                rows = []
            self._current = {r.table_name: (r.newest.version, list(r.newest.paths)) for r in rows}
        return self._current

    def version(self) -> int:
        return max((v for v, _ in self._load().values()), default=0)

    def tables(self) -> list[str]:
        return sorted(self._load())

    def behind(self, name: str, sources: tuple[str, ...] | list[str]) -> bool:
        """Whether one of `sources` was written after table `name`."""
        current = self._load()
        return any(current[s][0] > current.get(name, (0, []))[0] for s in sources if s in current)

    # ---- reads --------------------------------------------------------------

    def exists(self, name: str) -> bool:
        return name in self._load()

    def read(self, name: str) -> DataFrame:
        """The current version of a table; an empty table if never written."""
        schema = self.schemas[name]
        entry = self._load().get(name)
        if entry is None or not entry[1]:
            return self.spark.createDataFrame([], schema)
        return self.read_staged(name, entry[1])

    def read_lists(self, name: str) -> DataFrame:
        """The current version of a table in `schemas.LISTED`, with one row per key and a list of its rows."""
        key, rows = schemas.LISTED[name].names
        paths = self.paths(name)
        if paths and self._has_lists(name, paths):
            return self.spark.read.schema(schemas.LISTED[name]).parquet(*paths)
        others = [f.name for f in self.schemas[name].fields if f.name != key]
        return self.read(name).groupBy(key).agg(F.collect_list(F.struct(*others)).alias(rows))

    def _has_lists(self, name: str, paths: list[str]) -> bool:
        return name in schemas.LISTED and schemas.LISTED[name].names[1] in self.spark.read.parquet(*paths).columns

    def is_empty(self, name: str) -> bool:
        return self.read(name).isEmpty()

    # ---- writes -------------------------------------------------------------

    def stage(self, name: str, df: DataFrame, order: list[Column | str] | None = None, part: str | None = None) -> str:
        """Write `df` as a new, not yet current, folder of table `name`; return its path.

        Staged data can be read back and checked before `commit` makes it current.
        A table in `schemas.LISTED` may come with one row per key. With `part`, the folder is named for that part of
        the table, so that a later write can replace it and keep the others.
        """
        schema = self.schemas[name]
        if name in schemas.LISTED and schemas.LISTED[name].names[1] in df.columns:
            schema = schemas.LISTED[name]
        out = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        if order:
            out = out.orderBy(*order)
        path = os.path.join(self.root, name, f"v{self.version() + 1:06d}-{uuid.uuid4().hex[:8]}")
        if part is not None:
            path += f"/{_PART}=_{part.encode().hex()}"
        self._writer(name, out).parquet(path)
        return path

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in schemas.LOOKED_UP.get(name, ())}
        return df.write.mode("errorifexists").options(**filters)

    def parts(self, name: str) -> dict[str, str]:
        """Folders of the current version that were staged as parts, by the part's name."""
        found = {}
        for path in self._load().get(name, (0, []))[1]:
            label, _, value = path.rpartition("/")[2].partition("=")
            if label == _PART:
                found[bytes.fromhex(value[1:]).decode()] = path
        return found

    def paths(self, name: str) -> list[str]:
        """All folders of the current version."""
        return list(self._load().get(name, (0, []))[1])

    def read_staged(self, name: str, path: str | list[str]) -> DataFrame:
        paths = [path] if isinstance(path, str) else path
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        if self._has_lists(name, paths):
            key, rows = schemas.LISTED[name].names
            return self.spark.read.schema(schemas.LISTED[name]).parquet(*paths).select(key, F.inline(rows))
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def commit(self, staged: dict[str, str | list[str]], append: bool = False) -> int:
        """Make staged folders current, all in one manifest entry written last."""
        current = self._load()
        version = self.version() + 1
        entries = []
        for name, path in staged.items():
            previous = current.get(name, (0, []))[1] if append else []
            entries.append((version, name, previous + ([path] if isinstance(path, str) else path)))
        return self._enter(version, entries)

    def _enter(self, version: int, entries: list[tuple]) -> int:
        """Write one manifest entry; the folder name is new each time, so what a stopped commit left is no obstacle."""
        folder = os.path.join(self._manifest_dir(), f"v{version:06d}-{uuid.uuid4().hex[:8]}")
        self.spark.createDataFrame(entries, _MANIFEST).coalesce(1).write.mode("errorifexists").json(folder)
        self._current = None
        return version

    def publish(self, tables: dict[str, DataFrame], order: dict[str, list[Column | str]] | None = None,
                append: bool = False) -> int:
        """Write each table as a new version and make them all current together.

        With `append`, the new rows are added as another folder of the current
        version instead of replacing it. `order` gives a sort per table, so the
        written files are in that order.
        """
        order = order or {}
        return self.commit({n: self.stage(n, df, order.get(n)) for n, df in tables.items()}, append=append)

    def adopt(self, other: "TableStore", names: list[str] | tuple[str, ...]) -> int:
        """Make the current versions of `other`'s tables current here, in one entry."""
        theirs = other._load()
        version = self.version() + 1
        rows = [(version, n, theirs[n][1]) for n in names if n in theirs]
        return self._enter(version, rows)

    def reset(self, names: tuple[str, ...] | list[str]) -> int:
        """Make the named tables empty, with their declared schemas."""
        return self.publish({n: self.spark.createDataFrame([], self.schemas[n]) for n in names})
