"""The race for first place, against every combination of outcomes on made-up pools."""

from __future__ import annotations

import random
from itertools import product

import pytest

from poolcast.plans import elimination

SCORED = ("name string, forms_match_id string, spa_pred string, spa_home_team string, spa_away_team string, points int")
OUTCOMES = "forms_match_id string, spa_home_team string, spa_away_team string, result string"


def by_enumeration(points: dict, picks: dict, matches: list[str]) -> dict:
    """For each open match and ending, the names that are first under some combination."""
    first = {(m, e): set() for m in matches for e in ("home", "away", "draw")}
    for ends in product(("home", "away", "draw"), repeat=len(matches)):
        final = {n: p + sum(picks[n].get(m) == e for m, e in zip(matches, ends)) for n, p in points.items()}
        ahead = {n for n, p in final.items() if p == max(final.values())}
        for at in zip(matches, ends):
            first[at] |= ahead
    return first


@pytest.mark.parametrize("seed,width,people,spread", [(1, 4, 30, 4), (2, 5, 60, 6), (3, 3, 5, 1), (4, 1, 9, 2), (5, 5, 25, 9)])
def test_race_matches_enumeration(spark, seed, width, people, spread):
    rng = random.Random(seed)
    matches = [f"M{i}" for i in range(width)]
    text = {"home": "Norte", "away": "Sur", "draw": "Empate", "wrong": "Otro", "cased": "empate"}
    points = {f"p{i}": rng.randrange(spread) for i in range(people)}
    picks = {n: {m: rng.choice([*text, "home", "home", None]) for m in matches[:-1] if rng.random() < 0.8} for n in points}
    scored = [(n, "S1", "Norte", "Norte", "Sur", p) for n, p in points.items()]
    scored += [(n, m, text[e], "Norte", "Sur", 0) for n, own in picks.items() for m, e in own.items() if e]
    scored = spark.createDataFrame(scored, SCORED)
    outcomes = spark.createDataFrame([("S1", "Norte", "Sur", "DRAW"), *[(m, "Norte", "Sur", None) for m in matches]], OUTCOMES)
    want = by_enumeration(points, picks, matches)
    got = {r.name: r.eliminated for r in elimination.eliminated_participants(scored, outcomes).collect()}
    assert got == {n: not any(n in names for names in want.values()) for n in points}
    rows = elimination.open_match_scenarios(scored, outcomes).collect()
    assert {(r.forms_match_id, e): r[e] for r in rows for e in ("home", "away", "draw")} == {at: len(n) for at, n in want.items()}


def test_nothing_open_and_nobody_playing(spark):
    settled = spark.createDataFrame([("S1", "Norte", "Sur", "DRAW")], OUTCOMES)
    scored = spark.createDataFrame([("a", "S1", "Norte", "Norte", "Sur", 0), ("b", "S1", "Empate", "Norte", "Sur", 1)], SCORED)
    assert elimination.open_match_scenarios(scored, settled).count() == 0
    assert {r.name: r.eliminated for r in elimination.eliminated_participants(scored, settled).collect()} == {"a": True, "b": False}
    still_open = spark.createDataFrame([("S2", "Norte", "Sur", None)], OUTCOMES)
    assert [tuple(r)[3:] for r in elimination.open_match_scenarios(scored.limit(0), still_open).collect()] == [(0, 0, 0)]


def test_more_open_matches_than_a_pattern_holds_are_refused(spark):
    many = spark.createDataFrame([(f"M{i}", "Norte", "Sur", None) for i in range(32)], OUTCOMES)
    with pytest.raises(elimination.TooManyOpenMatchesError):
        elimination.open_matches(many)
