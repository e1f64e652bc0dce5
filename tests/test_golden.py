"""A small hand-worked pool run from raw rows to standings, explorer and matrices.

All teams, names, fixtures and documents here are made up for the test. The
settings differ from the defaults: a spelling fix Nortte -> Norte, the alias
Beto -> Alberto, a group phase of two picks and matrix bounds A1 and DF1.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from poolcast import schemas
from poolcast.plans import forms, pipeline, reports
from poolcast.sources.store import TableStore

GROUP = "Respuestas de formulario 1"
KO = "LAST_32"
AS_OF = "2026-06-30T00:00:00Z"
OPTS = forms.FormOptions(group_fixes=(("Nortte", "Norte"),))


def _team(name):
    return {"id": None, "name": name, "tla": None}


def _feed_match(i, date, home, away, stage, winner):
    return {"id": i, "utcDate": date, "status": "TIMED", "stage": stage, "group": None, "matchday": 1,
            "homeTeam": _team(home), "awayTeam": _team(away), "score": {"winner": winner, "duration": "REGULAR"},
            "lastUpdated": None}


def _doc(status, duration, winner, home, away):
    return json.dumps({"id": 0, "status": status,
                       "score": {"winner": winner, "duration": duration, "fullTime": {"home": home, "away": away}}})


@pytest.fixture(scope="module")
def golden(spark):
    teams = spark.createDataFrame([("T1", "Northland", "Norte"), ("T2", "Southland", "Sur"),
                                   ("T3", "Eastland", "Este"), ("T4", "Rockland", "Peñón")], schemas.TEAM_SHEET)
    fixtures = spark.createDataFrame([
        ("A1", "Northland", "Southland", "GROUP_STAGE"), ("A2", "Eastland", "Rockland", "GROUP_STAGE"),
        ("A3", "Southland", "Eastland", "GROUP_STAGE"), ("DF1", "Northland", "Eastland", "LAST_32"),
        ("DF10", "Southland", "Rockland", "LAST_32"), ("GF", "-", "-", "FINAL")], schemas.FIXTURE_SHEET)
    feed = spark.createDataFrame([(dt.datetime(2026, 6, 1), "CUP", [
        _feed_match(1, "2026-06-12T02:00:00Z", "Northland", "Southland", "GROUP_STAGE", "HOME_TEAM"),
        _feed_match(2, "2026-06-11T19:00:00Z", "Eastland", "Rockland", "GROUP_STAGE", None),
        _feed_match(3, "2026-06-13T19:00:00Z", "Eastland", "Southland", "GROUP_STAGE", "DRAW"),
        _feed_match(4, "2026-06-28T19:00:00Z", "Northland", "Eastland", "LAST_32", None),
        _feed_match(5, "2026-07-02T19:00:00Z", "Southland", "Rockland", "LAST_32", None),
        _feed_match(6, "2026-07-19T19:00:00Z", None, None, "FINAL", None)])], schemas.FEED_DOCS)
    at = dt.datetime(2026, 6, 29)
    docs = spark.createDataFrame([
        (1, 1, at, _doc("FINISHED", "REGULAR", "AWAY_TEAM", 0, 1)),
        (2, 2, at, _doc("IN_PLAY", "REGULAR", "HOME_TEAM", 1, 0)),
        (3, 2, at, _doc("FINISHED", "REGULAR", "DRAW", 1, 1)),
        (4, 4, at, _doc("FINISHED", "PENALTY_SHOOTOUT", "DRAW", 1, 1)),
        (5, 4, at, _doc("FINISHED", "PENALTY_SHOOTOUT", None, 4, 5)),
        (6, 5, at, _doc("FINISHED", "REGULAR", "HOME_TEAM", 2, 0))], schemas.RESULT_PAYLOADS)
    headers = spark.createDataFrame([(GROUP, 0, "A1"), (GROUP, 1, "A2"), (GROUP, 2, "A3"),
                                     (KO, 0, "DF1"), (KO, 1, "DF10")], schemas.FORM_HEADERS)
    ts = "01/06/2026 10:00:00"
    rows = spark.createDataFrame([
        (GROUP, 2, ts, None, " zoe o'neil ", ["Norte", "Empate", "Sur"]),
        (GROUP, 3, ts, None, "BETO", ["Nortte", "Este", "Empate"]),
        (GROUP, 4, ts, None, "ana-maría", ["Sur", "Empate"]),
        (GROUP, 5, ts, None, "Dani", ["", "Atlantis", "Sur"]),
        (GROUP, 6, ts, None, "Eli", []),
        (GROUP, 7, ts, None, "Gabi", ["Sur"]),
        (KO, 2, ts, None, "Zoe O'Neil", ["Norte", "Sur"]),
        (KO, 3, ts, None, "Alberto", ["Este", "Peñón"]),
        (KO, 4, ts, None, "ana-maría", ["Este", "Sur"]),
        (KO, 5, ts, None, "Fran", ["Este", "Sur"]),
        (KO, 6, ts, None, "Gabi", ["Este"])], schemas.FORM_ROWS)
    aliases = spark.createDataFrame([("Beto", "Alberto")], schemas.NAME_ALIASES)

    store = TableStore(spark, tempfile.mkdtemp(prefix="pool-golden-", dir="/tmp"))
    pipeline.seed_teams(store, teams)
    pipeline.load_matches(store, fixtures, feed, teams)
    pipeline.load_predictions(store, rows, headers, aliases, OPTS)
    pipeline.refresh_results(store, docs, AS_OF)
    pipeline.score_pool(store)
    return store


def test_matches_and_participants(golden):
    matches = {r.forms_match_id: (r.home_team_id, r.away_team_id, r.result) for r in golden.read("matches").collect()}
    assert matches == {"A1": ("T1", "T2", "HOME_TEAM"), "A2": ("T3", "T4", "DRAW"),
                       "DF1": ("T1", "T3", "AWAY_TEAM"), "DF10": ("T2", "T4", None)}
    people = [tuple(r) for r in golden.read("participants").orderBy("participant_id").collect()]
    assert people == [(0, "Zoe O'Neil"), (1, "Alberto"), (2, "Ana-María"), (3, "Dani"), (4, "Eli"), (5, "Gabi")]


def test_predictions_and_scored_counts(golden):
    preds = golden.read("predictions")
    assert preds.count() == 24
    assert preds.where(F.col("spa_pred") == "Pendiente").count() == 10
    assert preds.where(F.col("eng_pred") == "Pendiente").count() == 12
    assert golden.read("scored").count() == 14


def test_standings(golden):
    got = [(r.posicion, r.nombre, r.aciertos) for r in
           reports.standings(golden.read("leaderboard")).orderBy("numero").collect()]
    assert got == [(1, "Alberto", 2), (1, "Zoe O'Neil", 2), (3, "Ana-María", 1), (3, "Gabi", 1), (5, "Dani", 0)]
    summary = reports.standings_summary(golden.read("leaderboard")).first()
    assert (summary.participantes, summary.lider) == (5, "Alberto")


def test_matrix(golden):
    scored = golden.read("scored")
    cells = {}
    for part in (reports.pick_matrix(scored, last="A1"), reports.pick_matrix(scored, first="DF1")):
        for r in part.collect():
            cells[(r.participante, r.id)] = (r.prediccion, r.puntos)
    expect = {
        "Alberto": [("L", 0), ("L", 1), ("V", 1), ("V", 0)],
        "Ana-María": [("E", 1), ("V", 0), (None, None), (None, None)],
        "Dani": [(None, 0), (None, 0), (None, None), (None, None)],
        "Gabi": [(None, None), ("V", 0), ("V", 1), (None, None)],
        "Zoe O'Neil": [("E", 1), ("L", 1), ("L", 0), ("L", 0)],
    }
    for name, row in expect.items():
        assert [cells[(name, m)] for m in ("A2", "A1", "DF1", "DF10")] == row, name
    with pytest.raises(reports.MissingBoundError, match="J6"):
        reports.pick_matrix(scored, last="J6")


def test_explorer_group_phase(golden):
    got = [tuple(r) for r in reports.participant_explorer(golden.read("scored"), 5, group_size=2).collect()]
    assert got == [("2026-06-11  |  20:00", "Gabi", "A1", "Norte vs Sur", "Sur", "Norte", 0),
                   ("2026-06-28  |  13:00", "Gabi", "DF1", "Norte vs Este", "Este", "Este", 1)]
