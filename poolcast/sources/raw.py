"""Readers of the pool's landed raw inputs, always with declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from poolcast import schemas


def read_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one landed input table (Parquet) with its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(path)


def read_sheet_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a hand-kept sheet (team or fixture sheet) exported as UTF-8 CSV with a header row."""
    return (spark.read.schema(schemas.RAW[name]).option("header", True).option("encoding", "UTF-8")
            .option("mode", "FAILFAST").csv(path))


@dataclass
class RawInputs:
    """The seven raw inputs of one pool, found as `<name>.parquet` under a folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.path(name), name)
        return self._cache[name]

    @property
    def team_sheet(self) -> DataFrame:
        return self.table("team_sheet")

    @property
    def fixture_sheet(self) -> DataFrame:
        return self.table("fixture_sheet")

    @property
    def feed_docs(self) -> DataFrame:
        return self.table("feed_docs")

    @property
    def result_payloads(self) -> DataFrame:
        return self.table("result_payloads")

    @property
    def form_headers(self) -> DataFrame:
        return self.table("form_headers")

    @property
    def form_rows(self) -> DataFrame:
        return self.table("form_rows")

    @property
    def name_aliases(self) -> DataFrame:
        return self.table("name_aliases")
