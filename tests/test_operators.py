"""Global-order operators, rule checks, the table store, elimination and streaming."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from poolcast import schemas
from poolcast.operators import checks
from poolcast.operators.ordering import max_before, number_rows, rank_with_gaps
from poolcast.plans import pipeline
from poolcast.sources.raw import RawInputs
from poolcast.sources.store import TableStore


def test_number_rows_matches_single_window_with_a_hot_value(spark):
    rnd = random.Random(7)
    # A third of the rows share one score, the case a per-score window would put in one task.
    rows = [(f"n{i:05d}", 40 if i % 3 == 0 else rnd.randint(0, 80)) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, pts int")
    got = number_rows(df, [F.col("pts").desc(), F.col("name")], "numero", slices=7)
    want = df.withColumn("numero", F.row_number().over(Window.orderBy(F.desc("pts"), "name")))
    assert sorted(map(tuple, got.select("name", "numero").collect())) == \
        sorted(map(tuple, want.select("name", "numero").collect()))


def test_max_before_and_rank_with_gaps(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50)) for i in rnd.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "seq bigint, v int")
    got = {r.seq: r.m for r in max_before(df, [F.col("seq")], "v", "m", slices=5).collect()}
    ordered = sorted(rows)
    for i, (s, _) in enumerate(ordered):
        assert got[s] == (max(v for _, v in ordered[:i]) if i else None)
    ranks = rank_with_gaps(spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 1)], "n string, p int"),
                           "p", "r")
    assert {r.n: r.r for r in ranks.collect()} == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_rule_checks(spark):
    # Made-up teams with one of each violation.
    teams = spark.createDataFrame([("T1", "North", "Norte"), ("T1", "Dup", "Dup"), ("T22222", None, "x" * 51)],
                                  "team_id string, eng_team string, spa_team string")
    from poolcast.plans.schedule import team_violations
    got = {(r.rule, r.key_text, r.column_name) for r in team_violations(teams).collect()}
    assert got == {("not_null", "T22222", "eng_team"), ("length", "T22222", "team_id"),
                   ("length", "T22222", "spa_team"), ("unique", "T1", "team_id")}


def _store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="pool-store-", dir="/tmp"))


def test_store_reruns_and_refusals(spark, sf_small):
    raw = RawInputs(spark, sf_small)
    store = _store(spark)
    assert pipeline.seed_teams(store, raw.team_sheet)
    assert not pipeline.seed_teams(store, raw.team_sheet.limit(3))
    assert store.read("teams").count() == raw.team_sheet.count()
    n = pipeline.load_matches(store, raw.fixture_sheet, raw.feed_docs, raw.team_sheet)
    assert n > 0 and pipeline.load_matches(store, raw.fixture_sheet, raw.feed_docs, raw.team_sheet) == 0
    assert store.read("matches").count() == n
    pipeline.load_predictions(store, raw.form_rows, raw.form_headers, raw.name_aliases)
    before = store.read("participants").count()
    # A made-up group row repeating an existing participant's name must refuse the reload.
    first = raw.form_rows.where(F.col("tab") == "Respuestas de formulario 1").limit(1)
    repeated = raw.form_rows.unionByName(first.withColumn("row_pos", F.lit(10**9).cast("bigint")))
    with pytest.raises(checks.ValidationError):
        pipeline.load_predictions(store, repeated, raw.form_headers, raw.name_aliases)
    assert store.read("participants").count() == before
    pipeline.refresh_results(store, raw.result_payloads, "2030-07-13T00:00:00Z")
    once = sorted(map(tuple, store.read("matches").collect()))
    pipeline.refresh_results(store, raw.result_payloads, "2030-07-13T00:00:00Z")
    assert sorted(map(tuple, store.read("matches").collect())) == once


def test_sheets_round_trip_through_csv(spark, sf_small):
    from poolcast.sources.raw import read_sheet_csv

    raw = RawInputs(spark, sf_small)
    for name in ("team_sheet", "fixture_sheet"):
        folder = tempfile.mkdtemp(prefix=f"pool-{name}-", dir="/tmp")
        (raw.table(name).write.mode("overwrite").option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/csv"))
        back = read_sheet_csv(spark, f"{folder}/csv", name)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw.table(name).collect()))


def test_faulty_keys_are_those_with_a_violation(spark):
    from poolcast.operators import checks
    rows = [(1, "a", 7), (2, "b", 7), (2, "b", 7), (3, None, 7), (4, "too long", 7), (5, "e", 8), (None, "f", 7), (6, "g", None),
            (None, "h", 7)]
    df = spark.createDataFrame(rows, "id int, name string, ref int")
    parents = spark.createDataFrame([(7,), (7,)], "parent int")
    for required in (["name"], ["id", "name"]):
        rules = checks.Rules(["id"], required, {"name": 3}, {"ref": parents})
        listed = {r.key_text for r in checks.violations(df, "t", rules).collect()}
        found = {"" if r.id is None else str(r.id) for r in checks.faulty_keys(df, rules).collect()}
        assert found == listed == {"2", "3", "4", "5"} | ({""} if "id" in required else set())
    good = df.where("id = 1")
    checks.refuse_broken({"t": (good, rules)}, "refused")
    with pytest.raises(checks.ValidationError):
        checks.refuse_broken({"good": (good, rules), "t": (df, rules)}, "refused")


def test_faulty_keys_of_grouped_rows_shuffle_no_single_row(spark):
    # Made-up picks for 130 matches, more than one number has bits for.
    matches = spark.range(130).selectExpr("concat('m', id) AS match")
    people = spark.range(9).selectExpr("id AS person")
    good = people.crossJoin(matches).selectExpr("person", "match", "'x' AS pick")
    more = [(0, "m129", "x"), (1, "none", "x"), (2, None, "x"), (None, "m1", "x"), (None, "m1", "x"), (77, "m2", "x"), (4, "m5", None)]
    bad = good.where("not (person = 4 and match = 'm5')").union(spark.createDataFrame(more, "person bigint, match string, pick string"))
    rules = checks.Rules(["person", "match"], ["match", "pick"], {"match": 4}, {"person": people, "match": matches}, few="match")
    listed = {r.key_text for r in checks.violations(bad, "t", rules).collect()}
    found = {f"{'' if r.person is None else r.person}|{r.match or ''}" for r in checks.faulty_keys(bad, rules).collect()}
    assert found == listed == {"0|m129", "1|none", "2|", "77|m2", "4|m5"}
    assert checks.faulty_keys(good, rules).isEmpty()
    plan = checks._faulty_groups(good, rules)._jdf.queryExecution().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("match#" in line.partition("hashpartitioning")[2] for line in shuffles)


def test_numbers_over_many_slices(spark):
    from poolcast.operators.ordering import max_before, number_rows
    df = spark.range(300).selectExpr("(id * 7) % 300 AS k", "timestamp_micros(id * 3600000000) AS t")
    assert all(r.n == r.k + 1 for r in number_rows(df, ["k"], "n", slices=200).collect())
    got = {r.k: r.m for r in max_before(df, ["k"], "t", "m", slices=200).selectExpr("k", "unix_micros(m) AS m").collect()}
    hours = {(i * 7) % 300: i for i in range(300)}
    assert got == {k: max((hours[j] for j in range(k)), default=None) and 3_600_000_000 * max(hours[j] for j in range(k)) for k in hours} | {
        0: None, 1: 0}
