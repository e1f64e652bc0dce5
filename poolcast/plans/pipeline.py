"""The pool's batch jobs over the table store.

Each job reads its inputs, computes with the plans of this package, checks
the declared rules and only then makes its output current. A refused job
raises `ValidationError` and leaves every stored table as it was. Jobs are
idempotent: running one again over the same inputs changes nothing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolcast import schemas
from poolcast.operators.checks import refuse_broken, refuse_if_any, union_all
from poolcast.plans import forms, results, schedule, scoring
from poolcast.session import sized
from poolcast.sources.raw import RawInputs
from poolcast.sources.store import TableStore


class Refresh(NamedTuple):
    """What a refresh did: the matches it resolved, and how many landed documents were unusable."""

    resolved: DataFrame
    quarantined: int


def seed_teams(store: TableStore, team_sheet: DataFrame) -> bool:
    """Load the team sheet once, only while the stored teams table is empty."""
    if not store.is_empty("teams"):
        return False
    refuse_if_any(schedule.team_violations(team_sheet), "teams load refused")
    store.publish({"teams": team_sheet})
    return True


def load_matches(store: TableStore, fixture_sheet: DataFrame, feed_docs: DataFrame,
                 team_sheet: DataFrame) -> int:
    """Append the fixtures that match a feed element and are not stored yet."""
    stored = store.read("matches")
    new = schedule.load_matches(fixture_sheet, feed_docs, team_sheet, stored=stored)
    path = store.stage("matches", new)
    staged = store.read_staged("matches", path)
    n = staged.count()
    if n == 0:
        return 0
    refuse_if_any(schedule.match_violations(stored.unionByName(staged), store.read("teams")),
                  "matches load refused")
    store.commit({"matches": path}, append=True)
    return n


def load_predictions(store: TableStore, form_rows: DataFrame, form_headers: DataFrame,
                     name_aliases: DataFrame, opts: forms.FormOptions = forms.DEFAULT) -> None:
    """Reload participants and predictions from the form tabs, both or neither."""
    matches = store.read("matches")
    teams = store.read("teams")
    prepared = forms.prepared_rows(form_rows, form_headers, name_aliases, matches, opts)
    refuse_if_any(forms.validate_forms(form_rows, form_headers, name_aliases, matches, opts, prepared),
                  "predictions load refused")
    questions, rows = prepared
    participants = forms.participants_from_rows(rows, opts)
    predictions = forms.validated_predictions(participants, rows, teams, questions)
    staged = {"participants": store.stage("participants", participants),
              "predictions": store.stage("predictions", predictions)}
    participants = store.read_staged("participants", staged["participants"])
    predictions = store.read_staged("predictions", staged["predictions"])
    refuse_broken({"participants": (participants, forms.PARTICIPANT_RULES),
                   "predictions": (predictions, forms.prediction_rules(participants, matches))}, "predictions load refused")
    store.commit(staged)


def refresh_results(store: TableStore, result_payloads: DataFrame, as_of: str) -> Refresh:
    """Settle due matches and write the matches table as one new version."""
    matches = store.read("matches")
    landed = results.landed_until(result_payloads, as_of)
    resolved = results.resolve_results(matches, results.parse_result_payloads(landed), as_of)
    path = store.stage("matches", results.apply_results(matches, resolved))
    store.commit({"matches": path})
    return Refresh(resolved, results.quarantine_payloads(landed).count())


def stage_scores(store: TableStore, matches: DataFrame, open_apart: bool = False) -> dict[str, str | list[str]]:
    """Write `scored` and `leaderboard` for `matches`; the caller's commit makes them current.

    The leaderboard is summed from the written scored table. With
    `open_apart`, the picks of each week's matches get a folder of their own,
    so that `stage_settled` can leave those of other weeks alone. Each folder
    is listed from the ordered ballots, so no pick is sorted on its own.
    """
    outcomes = scoring.match_outcomes(matches, store.read("teams"))
    stored = store.read_lists("predictions"), store.read("participants")
    if open_apart:
        ballots = sized(scoring.ballots_in_order(*stored, outcomes), "ballots-in-order")
        dated = {week: ids for week, ids in scoring.weeks(matches).items() if week}
        picks = {week: scoring.listed(ballots, ids) for week, ids in dated.items()}
        picks[""] = scoring.listed(ballots, [m for ids in dated.values() for m in ids], others=True)
        scored_path = [store.stage("scored", scoring.score_pool(p, outcomes), part=week) for week, p in picks.items()]
    else:
        scored_path = store.stage("scored", scoring.score_pool(scoring.submitted_in_order(*stored, outcomes), outcomes))
    board = scoring.leaderboard(store.read_staged("scored", scored_path))
    return {"scored": scored_path, "leaderboard": store.stage("leaderboard", board, scoring.leaderboard_order())}


def stage_settled(store: TableStore, matches: DataFrame, settled: list[str]) -> dict[str, str | list[str]]:
    """Score only the weeks with newly settled matches again, and add what these earn to the leaderboard.

    An open match has earned nobody a point, so its old picks take nothing
    away. The picks of a week keep their order, and those of all other weeks
    stay in the files that hold them.
    """
    newly = F.col("forms_match_id").isin(settled)
    by_week = store.parts("scored")
    replaced = {week: by_week[week] for week in scoring.weeks(matches.where(newly)) if week in by_week}
    outcomes = scoring.match_outcomes(matches, store.read("teams"))
    paths = []
    for week, path in replaced.items():
        picks = store.read_staged("scored", path).select("forms_match_id", "participant_id", "name", "spa_pred")
        paths.append(store.stage("scored", scoring.score_pool(picks, outcomes), part=week))
    earned = scoring.leaderboard(store.read_staged("scored", paths).where(newly))
    board = store.read("leaderboard").unionByName(earned).groupBy("name").agg(F.sum("total_points").alias("total_points"))
    kept = [p for p in store.paths("scored") if p not in replaced.values()]
    return {"scored": [*kept, *paths], "leaderboard": store.stage("leaderboard", board, scoring.leaderboard_order())}


def settle(store: TableStore, result_payloads: DataFrame, as_of: str, rescore: bool) -> None:
    """Settle due matches and, with `rescore`, bring the scores up to date in the same step.

    Picks are scored by difference if the stored scores follow the stored
    tables and keep weeks apart; otherwise once in full. Without a
    newly settled match, current scores are left alone.
    """
    matches = store.read("matches")
    landed = results.landed_until(result_payloads, as_of)
    resolved = sized(results.resolve_results(matches, results.parse_result_payloads(landed), as_of), "resolved")
    settled = [r.forms_match_id for r in resolved.select("forms_match_id").collect()]  # at most the fixtures
    outdated = rescore and (store.behind("leaderboard", schemas.BASE_TABLES) or not store.exists("leaderboard"))
    if not settled and not outdated:
        return
    staged: dict[str, str | list[str]] = {"matches": store.stage("matches", results.apply_results(matches, resolved))}
    if rescore:
        refreshed = store.read_staged("matches", staged["matches"])
        if outdated or not store.parts("scored"):
            staged |= stage_scores(store, refreshed, open_apart=True)
        else:
            staged |= stage_settled(store, refreshed, settled)
    store.commit(staged)


def score_pool(store: TableStore, open_apart: bool = False) -> None:
    """Rewrite `scored` and `leaderboard` from the stored tables."""
    store.commit(stage_scores(store, store.read("matches"), open_apart))


def scheduled_refresh(store: TableStore, result_payloads: DataFrame, as_of: str) -> DataFrame:
    """Settle due matches, rescore, and report participants whose totals changed.

    The leaderboard read before the refresh keeps pointing at that version's
    files, since every write lands in a new folder.
    """
    if not store.exists("leaderboard"):
        score_pool(store, open_apart=True)
    before = store.read("leaderboard").withColumnRenamed("total_points", "points_before")
    settle(store, result_payloads, as_of, rescore=True)
    after = store.read("leaderboard").withColumnRenamed("total_points", "points_after")
    return (before.join(after, "name", "inner").where(F.col("points_before") != F.col("points_after"))
            .select("name", "points_before", "points_after"))


def backfill_refreshes(store: TableStore, result_payloads: DataFrame, first: str, runs: int) -> DataFrame:
    """Settle the stored matches as `runs` daily refreshes from `first` would have, and return the log of the runs.

    All runs are worked out in one pass. The matches after the last run and
    the log become current together, so a backfill that stopped starts afresh,
    and one that had ended gives the stored log again.
    """
    if not store.exists("refresh_log"):
        matches = store.read("matches")
        parsed = sized(results.parse_result_payloads(result_payloads), "parsed-documents")
        resolved = sized(results.resolved_by_run(matches, parsed, first, runs), "resolved-by-run")
        store.publish({"matches": results.apply_results(matches, resolved.where("result is not null")),
                       "refresh_log": results.refresh_log(resolved, parsed, first, runs)})
    return store.read("refresh_log")


def rebuild_pool(store: TableStore, raw: RawInputs, as_of: str,
                 opts: forms.FormOptions = forms.DEFAULT) -> DataFrame:
    """Reset the base tables and rebuild everything from the raw inputs.

    The work happens in a scratch store that starts empty; the target store
    switches to its tables in one step at the end, so a refusal anywhere
    leaves the previous tables current and readable.
    """
    scratch = TableStore(store.spark, store.root + f"/_rebuild-v{store.version() + 1:06d}")
    scratch.reset(schemas.BASE_TABLES)
    seed_teams(scratch, raw.team_sheet)
    load_matches(scratch, raw.fixture_sheet, raw.feed_docs, raw.team_sheet)
    load_predictions(scratch, raw.form_rows, raw.form_headers, raw.name_aliases, opts)
    refresh_results(scratch, raw.result_payloads, as_of)
    score_pool(scratch)
    names = list(schemas.BASE_TABLES) + ["scored", "leaderboard"]
    store.adopt(scratch, names)
    return table_counts(store, names)


def table_counts(store: TableStore, names: list[str]) -> DataFrame:
    """Row count of each named stored table, as (table_name, rows)."""
    frames = [store.read(n).agg(F.count("*").cast("bigint").alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n in names]
    return union_all(frames)


def validate_base_tables(raw: RawInputs, opts: forms.FormOptions = forms.DEFAULT) -> DataFrame:
    """Every violation of the base tables' rules in the candidate tables of a fresh load."""
    teams = raw.team_sheet
    matches = sized(schedule.load_matches(raw.fixture_sheet, raw.feed_docs, raw.team_sheet), "matches")
    load = forms.build_predictions(raw.form_rows, raw.form_headers, raw.name_aliases, teams, matches, opts)
    predictions = sized(forms.predictions_table(load), "candidate-predictions")
    return union_all([
        schedule.team_violations(teams),
        schedule.match_violations(matches, teams),
        forms.participant_violations(load.participants),
        forms.prediction_violations(predictions, load.participants, matches),
    ])

