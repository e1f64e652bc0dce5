"""The whole chain from raw tables to standings, against the brute-force model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import bruteforce as B
from poolcast import queries as q
from poolcast.plans import reports


def _utc(v):
    return v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) and v.tzinfo is None else v


@pytest.fixture(scope="module")
def model(sf_small):
    matches, resolved = B.refresh(sf_small, B.AS_OF)
    return dict(loaded=B.load_matches(sf_small), refreshed=matches, resolved=resolved,
                participants=B.participants(sf_small), scored=B.scored(sf_small, B.AS_OF),
                board=B.leaderboard(sf_small, B.AS_OF))


def test_load_matches(spark, sf_small, model):
    got = {r.forms_match_id: r.asDict() for r in q.load_matches(spark, sf_small).collect()}
    assert set(got) == set(model["loaded"])
    for k, m in model["loaded"].items():
        for c in ("stage", "home_team_id", "away_team_id", "api_match_id", "result"):
            assert got[k][c] == m[c], (k, c)
        assert _utc(got[k]["date"]) == m["date"]


def test_load_history_and_counts(spark, sf_small, model):
    hist = {r.forms_match_id: _utc(r.loaded_at) for r in q.match_load_history(spark, sf_small).collect()}
    assert hist == {k: m["loaded_at"] for k, m in model["loaded"].items()}
    counts = q.load_counts(spark, sf_small).agg(F.sum("stored")).first()[0]
    assert counts == len(model["loaded"])


def test_resolve_and_refresh(spark, sf_small, model):
    resolved = {r.forms_match_id: (r.seq, r.result) for r in q.resolve_results(spark, sf_small).collect()}
    assert resolved == model["resolved"]
    refreshed = {r.forms_match_id: r.result for r in q.refresh_results(spark, sf_small).collect()}
    assert refreshed == {k: m["result"] for k, m in model["refreshed"].items()}


def test_participants_and_predictions(spark, sf_small, model):
    got = [(r.participant_id, r.name) for r in q.load_participants(spark, sf_small).orderBy("participant_id").collect()]
    assert got == model["participants"]
    expect = {(p["participant_id"], p["forms_match_id"]): (p["eng_pred"], p["spa_pred"])
              for p in B.predictions(sf_small, set(model["loaded"]))}
    preds = {(r.participant_id, r.forms_match_id): (r.eng_pred, r.spa_pred)
             for r in q.load_predictions(spark, sf_small).collect()}
    assert preds == expect


def test_scored_leaderboard_standings(spark, sf_small, model):
    scored = q.score_pool(spark, sf_small).collect()

    def key(s):
        return s["participant_id"], s["forms_match_id"]

    expect = {key(s): (s["spa_outcome"], s["points"]) for s in model["scored"]}
    assert {key(r.asDict()): (r.spa_outcome, r.points) for r in scored} == expect
    ordered = [(r.participant_id, r.date, r.forms_match_id) for r in scored]
    assert ordered == sorted(ordered)
    board = {r.name: r.total_points for r in q.leaderboard(spark, sf_small).collect()}
    assert board == model["board"]
    assert sum(board.values()) == sum(s["points"] for s in model["scored"])
    got = [tuple(r) for r in q.standings(spark, sf_small).orderBy("numero").collect()]
    assert got == B.standings(model["board"])
    summary = q.standings_summary(spark, sf_small).first()
    assert (summary.participantes, summary.lider) == (len(model["board"]), B.standings(model["board"])[0][1])


def test_explorer_and_matrices(spark, sf_small, model):
    mine = sorted((s for s in model["scored"] if s["participant_id"] == 0),
                  key=lambda s: (s["date"], s["forms_match_id"]))[:72]
    got = q.participant_explorer(spark, sf_small).collect()
    assert [r.id for r in got] == [s["forms_match_id"] for s in mine]
    assert [r.fecha for r in got] == [B.explorer_fecha(s["date"]) for s in mine]
    order = {}
    for s in sorted(model["scored"], key=lambda s: (s["date"], s["forms_match_id"])):
        order.setdefault(s["forms_match_id"], len(order) + 1)
    group = q.pick_matrix_group(spark, sf_small)
    names = {s["name"] for s in model["scored"]}
    sliced = [m for m, o in order.items() if o <= order["J6"]]
    assert group.count() == len(names) * len(sliced)
    cell = {(s["name"], s["forms_match_id"]): s for s in model["scored"]}
    for r in group.collect():
        s = cell.get((r.participante, r.id))
        assert r.puntos == (s["points"] if s else None)
        assert r.acierto == bool(s and s["points"] == 1)


def test_matrix_bound_must_exist(spark, sf_small):
    scored = spark.createDataFrame([("A1", 0, "Ana", "X", "Y", "X", "X", 1, dt.datetime(2030, 6, 1))],
                                   "forms_match_id string, participant_id int, name string, spa_home_team string,"
                                   " spa_away_team string, spa_pred string, spa_outcome string, points int,"
                                   " date timestamp")
    with pytest.raises(reports.MissingBoundError, match="J6"):
        reports.pick_matrix(scored, last="J6")
