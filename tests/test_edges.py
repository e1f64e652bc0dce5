"""Edge cases of the pool's rules, on small made-up rows and on reordered landed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from poolcast import schemas
from poolcast.plans import forms, reports, results, schedule, scoring
from poolcast.sources.raw import RawInputs

AS_OF = "2030-07-13T00:00:00Z"


def _matches(spark, rows):
    return spark.createDataFrame(rows, schemas.MATCHES)


def test_kickoff_at_as_of_is_due_and_unknown_ids_insert_nothing(spark):
    kickoff = dt.datetime(2030, 7, 13)
    matches = _matches(spark, [("A1", "GROUP_STAGE", "T1", "T2", 1, kickoff, None),
                               ("A2", "GROUP_STAGE", "T1", "T2", 2, kickoff + dt.timedelta(seconds=1), None)])
    assert [r.forms_match_id for r in results.due_matches(matches, AS_OF).collect()] == ["A1"]
    resolved = spark.createDataFrame([("ZZ9", 999, "HOME_TEAM", 1)],
                                     "forms_match_id string, api_match_id int, result string, seq bigint")
    after = results.apply_results(matches, resolved)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, matches.collect()))


def test_aliases_apply_once_and_never_chain(spark):
    # Made-up names: A -> B and B -> C must turn "a" into "B", not "C".
    rows = spark.createDataFrame([("Respuestas de formulario 1", 1, "01/06/2030 10:00:00", None, " a ", []),
                                  ("Respuestas de formulario 1", 2, "01/06/2030 10:00:00", None, "b", [])],
                                 schemas.FORM_ROWS)
    aliases = spark.createDataFrame([("A", "B"), ("B", "C"), ("B", "C")], schemas.NAME_ALIASES)
    got = {r.row_pos: (r.name, r.aliased) for r in forms.name_cleaning(rows, aliases).collect()}
    assert got == {1: ("B", True), 2: ("C", True)}


def test_label_in_two_tabs_is_reported(spark):
    rows = spark.createDataFrame([], schemas.FORM_ROWS).select(
        F.lit("x").alias("key"), "tab", "row_pos", F.array().cast("array<string>").alias("answers"))
    questions = [forms.Question("Respuestas de formulario 1", 0, "A1"), forms.Question("LAST_32", 0, "A1")]
    got = [tuple(r) for r in forms.form_violations(rows, questions).collect()]
    assert got == [("label_in_two_tabs", None, "A1", 2)]


def test_empty_pool_gives_empty_standings(spark):
    board = spark.createDataFrame([], schemas.LEADERBOARD)
    assert reports.standings(board).count() == 0
    summary = reports.standings_summary(board).first()
    assert (summary.participantes, summary.lider) == (0, None)


def test_long_name_and_unknown_team_are_one_violation_each(spark):
    people = spark.createDataFrame([(0, "x" * 51), (1, "Ana")], schemas.PARTICIPANTS)
    assert [(r.rule, r.key_text) for r in forms.participant_violations(people).collect()] == [("length", "0")]
    teams = spark.createDataFrame([("T1", "North", "Norte"), ("T2", "South", "Sur")], schemas.TEAMS)
    matches = _matches(spark, [("A1", "GROUP_STAGE", "T1", "T9", 1, dt.datetime(2030, 6, 1), None)])
    got = [(r.rule, r.column_name) for r in schedule.match_violations(matches, teams).collect()]
    assert got == [("foreign_key", "away_team_id")]


def test_group_row_order_sets_ids_but_not_standings(spark, sf_small):
    raw = RawInputs(spark, sf_small)
    matches = schedule.load_matches(raw.fixture_sheet, raw.feed_docs, raw.team_sheet)
    outcomes = scoring.match_outcomes(results.refresh_results(
        matches, results.parse_result_payloads(raw.result_payloads), AS_OF), raw.team_sheet)

    def board(form_rows):
        load = forms.build_predictions(form_rows, raw.form_headers, raw.name_aliases, raw.team_sheet, matches)
        scored = scoring.score_pool(load.submitted, outcomes)
        ids = {r.name: r.participant_id for r in load.participants.collect()}
        return ids, sorted(map(tuple, reports.standings(scoring.leaderboard(scored)).collect()))

    ids, standings = board(raw.form_rows)
    reversed_rows = raw.form_rows.withColumn(
        "row_pos", F.when(F.col("tab") == "Respuestas de formulario 1", -F.col("row_pos")).otherwise(F.col("row_pos")))
    ids_rev, standings_rev = board(reversed_rows)
    n = len(ids)
    assert ids_rev == {name: n - 1 - i for name, i in ids.items()}
    assert standings_rev == standings
