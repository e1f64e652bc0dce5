"""Candidate predictions: what the base-table rules see before a load is refused."""

from __future__ import annotations

from poolcast import settings as S
from poolcast.operators import checks
from poolcast.plans import forms

QUESTIONS = [forms.Question(S.GROUP_TAB, 0, "M1"), forms.Question(S.GROUP_TAB, 1, "M2"), forms.Question("Final", 0, "M3")]


def _tables(spark):
    # Made-up sheet: Ana answers all, Bo has no row in the final tab, Cy two, and nobody is called Dan.
    rows = spark.createDataFrame([
        ("Ana", S.GROUP_TAB, 1, ["Peru", None]), ("Bo", S.GROUP_TAB, 2, [S.DRAW_ES, "Chile"]), ("Cy", S.GROUP_TAB, 3, ["x" * 60, ""]),
        ("Ana", "Final", 1, ["Peru"]), ("Cy", "Final", 2, ["Peru"]), ("Cy", "Final", 3, ["Chile"]), ("Dan", "Final", 4, ["Peru"]),
        ("Ana", "Notes", 1, []), (None, "Final", 5, ["Peru"])], "key string, tab string, row_pos long, answers array<string>")
    people = spark.createDataFrame([(0, "Ana"), (1, "Bo"), (2, "Cy"), (3, None)], "participant_id int, name string")
    teams = spark.createDataFrame([("PER", "Peru", "Peru"), ("CHI", "Chile", "Chile")], "team_id string, spa_team string, eng_team string")
    return rows, people, teams


def test_candidates_equal_the_grid_without_shuffling_it(spark):
    rows, people, teams = _tables(spark)
    got = forms.candidate_predictions(people, rows, teams, QUESTIONS)
    grid = forms._grid_predictions(people, rows, teams, QUESTIONS)
    assert sorted(map(str, got.collect())) == sorted(map(str, grid.collect())) and got.count() == 13
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "forms_match_id" in line]


def test_violations_of_faulty_participants(spark):
    rows, people, teams = _tables(spark)
    picks = forms.candidate_predictions(people, rows, teams, QUESTIONS).drop("name")
    matches = spark.createDataFrame([("M1",), ("M3",)], "forms_match_id string")
    got = forms.prediction_violations(picks, people.where("participant_id < 3"), matches).collect()
    key = "participant_id|forms_match_id"
    expected = [(checks.FOREIGN_KEY, f"{p}|M2", "forms_match_id") for p in range(4)]
    expected += [(checks.FOREIGN_KEY, f"3|{m}", "participant_id") for m in ("M1", "M2", "M3")]
    expected += [(checks.LENGTH, "2|M1", "spa_pred"), (checks.UNIQUE, "2|M3", key)]
    assert sorted((r.rule, r.key_text, r.column_name) for r in got) == sorted(expected)
