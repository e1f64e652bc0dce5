"""Faulty documents, kick-offs and forms, and a store whose last commit was interrupted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from poolcast import queries as q
from poolcast.functions.payloads import parsed, unusable_reason
from poolcast.functions.timefmt import parse_instant
from poolcast.operators.checks import ValidationError
from poolcast.session import ensure_utc, fresh_folder
from poolcast.sources.store import TableStore

# Made-up result documents.
GOOD = '{"status": "FINISHED", "score": {"winner": "DRAW"}}'


def test_only_one_json_value_is_a_document(spark):
    ensure_utc(spark)
    bodies = [GOOD, GOOD + " tail", GOOD + "," + GOOD, GOOD[:-1] + ', "status": "PAUSED"}', "", None, "[1]", "null"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = rows.select("i", unusable_reason(F.col("body"), parsed(F.col("body"))).alias("r")).orderBy("i").collect()
    assert [r.r for r in got] == [None, "unparsable", "unparsable", None, "empty", "empty", "incomplete", "incomplete"]


def test_kickoff_needs_a_date_and_a_time(spark):
    ensure_utc(spark)
    texts = ["2030-06-17T16:00:00Z", "12:30", "2030-06-17", "2030", "soon", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = rows.select("i", parse_instant(F.col("t")).isNotNull().alias("ok")).orderBy("i").collect()
    assert [r.ok for r in got] == [True, False, False, False, False, False]


def test_reports_refuse_a_repeated_name(spark, sf_small):
    folder = fresh_folder(spark, "repeated-name")
    for name in ("team_sheet", "fixture_sheet", "feed_docs", "result_payloads", "form_headers", "name_aliases"):
        spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    rows = spark.read.parquet(os.path.join(sf_small, "form_rows.parquet"))
    again = rows.where("tab like 'Respuestas%'").orderBy("row_pos").limit(1).withColumn("row_pos", F.lit(10**9).cast("long"))
    rows.union(again).write.parquet(os.path.join(folder, "form_rows.parquet"))
    for job in (q.standings, q.pending_picks):
        with pytest.raises(ValidationError, match="predictions load refused"):
            job(spark, folder).collect()


def test_a_stopped_commit_does_not_block_the_store(spark):
    store = TableStore(spark, fresh_folder(spark, "store"))
    teams = spark.createDataFrame([("A", "x", "y")], "team_id string, eng_team string, spa_team string")
    store.publish({"teams": teams})
    # What a commit leaves that stopped before its entry was complete.
    spark.range(0).write.json(os.path.join(store.root, "_manifest", "v000002"))
    store = TableStore(spark, store.root)
    store.publish({"teams": teams}, append=True)
    assert TableStore(spark, store.root).read("teams").count() == 2


def test_participant_history_follows_the_standings(spark, sf_small):
    rows = q.participant_history(spark, sf_small).orderBy("matchday").collect()
    assert rows and [r.points for r in rows] == sorted(r.points for r in rows)
    assert q.participant_history(spark, sf_small, "nobody of this name").count() == 0
