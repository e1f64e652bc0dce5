"""Runnable jobs of the pool, each a function of (spark, folder of raw inputs).

Each function reads the landed raw tables (`<name>.parquet`) from the folder
and returns its result as a DataFrame. Report jobs are lazy plans over the
raw inputs. Jobs whose purpose is to write (seeding, loads, the refresh,
scoring, rebuild, streams) write to a fresh table store below the session's
shared checkpoint folder and return what they read back.

The settlement instant of the landed tournament defaults to `REPORT_AS_OF`
and can be changed with the `poolcast.asOf` session setting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolcast import settings as S
from poolcast.operators.checks import refuse_if_any
from poolcast.plans import  elimination, forms, pipeline, reports, results, schedule
from poolcast.plans.pool import Pool
from poolcast.session import as_of, ensure_utc, fresh_folder
from poolcast.sources.raw import RawInputs
from poolcast.sources.store import TableStore

# The instant at which the landed tournament is settled and reported.
REPORT_AS_OF = "2030-07-13T00:00:00Z"
# When the race for first place is examined: the knockout rounds are under way and much is still open.
RACE_AS_OF = "2030-07-06T00:00:00Z"

# The daily refreshes of the tournament.
FIRST_REFRESH, DAILY_REFRESHES = "2030-06-14T00:00:00Z", 30


def _pool(spark: SparkSession, path: str, default: str = REPORT_AS_OF) -> Pool:
    ensure_utc(spark)
    return Pool(RawInputs(spark, path), as_of(spark, default))


def _raw(spark: SparkSession, path: str) -> RawInputs:
    ensure_utc(spark)
    return RawInputs(spark, path)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, fresh_folder(spark, purpose))


# ---- feed and schedule -------------------------------------------------------

def feed_matches(spark: SparkSession, path: str) -> DataFrame:
    return schedule.feed_matches(_raw(spark, path).feed_docs)


def latest_feed_matches(spark: SparkSession, path: str) -> DataFrame:
    return schedule.latest_feed_matches(_raw(spark, path).feed_docs)


def seed_teams(spark: SparkSession, path: str) -> DataFrame:
    """Seed a fresh teams table from the team sheet."""
    raw = _raw(spark, path)
    store = _store(spark, "seed-teams")
    pipeline.seed_teams(store, raw.team_sheet)
    return store.read("teams")


def load_matches(spark: SparkSession, path: str) -> DataFrame:
    """Store matches from every landed fetch into a fresh store."""
    raw = _raw(spark, path)
    store = _store(spark, "load-matches")
    pipeline.seed_teams(store, raw.team_sheet)
    pipeline.load_matches(store, raw.fixture_sheet, raw.feed_docs, raw.team_sheet)
    return store.read("matches")


def match_load_history(spark: SparkSession, path: str) -> DataFrame:
    raw = _raw(spark, path)
    return schedule.match_load_history(raw.fixture_sheet, raw.feed_docs, raw.team_sheet)


def load_counts(spark: SparkSession, path: str) -> DataFrame:
    raw = _raw(spark, path)
    return schedule.load_counts(raw.fixture_sheet, raw.feed_docs, raw.team_sheet)


def unloaded_fixtures(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return schedule.unloaded_fixtures(pool.raw.fixture_sheet, pool.matches)


def feed_kickoff_changes(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return schedule.feed_kickoff_changes(pool.matches, pool.raw.feed_docs)


def feed_result_mismatches(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return schedule.feed_result_mismatches(pool.refreshed, pool.raw.feed_docs)


# ---- result documents ----------------------------------------------------------

def parse_result_payloads(spark: SparkSession, path: str) -> DataFrame:
    return results.parse_result_payloads(_raw(spark, path).result_payloads)


def quarantine_payloads(spark: SparkSession, path: str) -> DataFrame:
    return results.quarantine_payloads(_raw(spark, path).result_payloads)


def late_payloads(spark: SparkSession, path: str) -> DataFrame:
    return results.late_payloads(_raw(spark, path).result_payloads)


def due_matches(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return results.due_matches(pool.matches, pool.as_of)


def resolve_results(spark: SparkSession, path: str) -> DataFrame:
    return _pool(spark, path).resolved


def refresh_results(spark: SparkSession, path: str) -> DataFrame:
    """Load matches into a fresh store and refresh them."""
    pool = _pool(spark, path)
    raw = pool.raw
    store = _store(spark, "refresh-results")
    pipeline.seed_teams(store, raw.team_sheet)
    pipeline.load_matches(store, raw.fixture_sheet, raw.feed_docs, raw.team_sheet)
    pipeline.refresh_results(store, raw.result_payloads, pool.as_of)
    return store.read("matches")


def backfill_refreshes(spark: SparkSession, path: str) -> DataFrame:
    """Log of a refresh at midnight for every day of the tournament, over matches loaded into a fresh store."""
    raw = _raw(spark, path)
    store = _store(spark, "backfill-refreshes")
    pipeline.seed_teams(store, raw.team_sheet)
    pipeline.load_matches(store, raw.fixture_sheet, raw.feed_docs, raw.team_sheet)
    return pipeline.backfill_refreshes(store, raw.result_payloads, FIRST_REFRESH, DAILY_REFRESHES)


def overdue_matches(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return results.overdue_matches(pool.refreshed, pool.raw.result_payloads, pool.as_of)


def result_conflicts(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return results.result_conflicts(pool.refreshed, pool.parsed_payloads)


def settlement_lag(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return results.settlement_lag(pool.matches, pool.resolved, pool.raw.result_payloads)


# ---- forms -----------------------------------------------------------------------

def form_cells(spark: SparkSession, path: str) -> DataFrame:
    raw = _raw(spark, path)
    return forms.form_cells(raw.form_rows, raw.form_headers)


def unregistered_columns(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return forms.unregistered_columns(pool.raw.form_headers, pool.matches)


def duplicate_form_copies(spark: SparkSession, path: str) -> DataFrame:
    return forms.duplicate_form_copies(_raw(spark, path).form_rows)


def email_submissions(spark: SparkSession, path: str) -> DataFrame:
    return forms.email_submissions(_raw(spark, path).form_rows)


def approx_distinct_respondents(spark: SparkSession, path: str) -> DataFrame:
    return forms.approx_distinct_respondents(_raw(spark, path).form_rows)


def submissions_by_day(spark: SparkSession, path: str) -> DataFrame:
    return forms.submissions_by_day(_raw(spark, path).form_rows)


def late_form_rows(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return forms.late_form_rows(pool.raw.form_rows, pool.raw.form_headers, pool.matches)


def name_cleaning(spark: SparkSession, path: str) -> DataFrame:
    raw = _raw(spark, path)
    return forms.name_cleaning(raw.form_rows, raw.name_aliases)


def alias_usage(spark: SparkSession, path: str) -> DataFrame:
    raw = _raw(spark, path)
    return forms.alias_usage(raw.form_rows, raw.name_aliases)


def lost_knockout_rows(spark: SparkSession, path: str) -> DataFrame:
    raw = _raw(spark, path)
    return forms.lost_knockout_rows(raw.form_rows, raw.name_aliases)


def recover_knockout_rows(spark: SparkSession, path: str) -> DataFrame:
    """Lost knockout rows with the participant they belong to, and the picks and points they would restore."""
    pool = _pool(spark, path)
    raw = pool.raw
    questions = forms.registered_questions(raw.form_headers, pool.matches)
    return forms.recover_knockout_rows(raw.form_rows, raw.name_aliases, questions, pool.outcomes)


def answer_fates(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    raw = pool.raw
    questions, rows = forms.prepared_rows(raw.form_rows, raw.form_headers, raw.name_aliases, pool.matches)
    refuse_if_any(forms.form_violations(rows, questions), "predictions load refused")
    unregistered = forms.unregistered_columns(raw.form_headers, pool.matches)
    return forms.answer_fates(raw.form_rows, unregistered, rows, questions, pool.outcomes, pool.teams)


def validate_forms(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    raw = pool.raw
    return forms.validate_forms(raw.form_rows, raw.form_headers, raw.name_aliases, pool.matches)


def _loaded_store(spark: SparkSession, pool: Pool, purpose: str) -> TableStore:
    raw = pool.raw
    store = _store(spark, purpose)
    pipeline.seed_teams(store, raw.team_sheet)
    pipeline.load_matches(store, raw.fixture_sheet, raw.feed_docs, raw.team_sheet)
    pipeline.load_predictions(store, raw.form_rows, raw.form_headers, raw.name_aliases)
    return store


def load_participants(spark: SparkSession, path: str) -> DataFrame:
    return _loaded_store(spark, _pool(spark, path), "load-participants").read("participants")


def load_predictions(spark: SparkSession, path: str) -> DataFrame:
    return _loaded_store(spark, _pool(spark, path), "load-predictions").read("predictions")


def pending_picks(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return reports.pending_picks(pool.participants, pool.submitted, len(pool.prediction_load.questions))


def unknown_picks(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return reports.unknown_picks(pool.submitted, pool.teams)


def off_fixture_picks(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return reports.off_fixture_picks(pool.submitted, pool.outcomes_before_refresh, pool.teams)


def pick_distribution(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    labels = sorted({question.label for question in pool.prediction_load.questions})
    return reports.pick_distribution(pool.submitted, pool.outcomes_before_refresh, labels,
                                     pool.participants.count())


def validate_base_tables(spark: SparkSession, path: str) -> DataFrame:
    return pipeline.validate_base_tables(_raw(spark, path))


def rebuild_pool(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild a fresh store from the raw inputs and count its tables."""
    pool = _pool(spark, path)
    store = _store(spark, "rebuild-pool")
    return pipeline.rebuild_pool(store, pool.raw, pool.as_of)


# ---- scoring and reports ---------------------------------------------------------

def match_outcomes(spark: SparkSession, path: str) -> DataFrame:
    return _pool(spark, path).outcomes.drop("stage", "result")


def score_pool(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    store = _loaded_store(spark, pool, "score-pool")
    pipeline.refresh_results(store, pool.raw.result_payloads, pool.as_of)
    pipeline.score_pool(store)
    return store.read("scored")


def leaderboard(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    store = _loaded_store(spark, pool, "leaderboard")
    pipeline.refresh_results(store, pool.raw.result_payloads, pool.as_of)
    pipeline.score_pool(store)
    return store.read("leaderboard")


def scheduled_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Score the pool before the refresh, then run the scheduled refresh and report changed totals."""
    pool = _pool(spark, path)
    store = _loaded_store(spark, pool, "scheduled-refresh")
    pipeline.score_pool(store, open_apart=True)
    return pipeline.scheduled_refresh(store, pool.raw.result_payloads, pool.as_of)


def standings(spark: SparkSession, path: str) -> DataFrame:
    return reports.standings(_pool(spark, path).leaderboard)


def deadline_standings(spark: SparkSession, path: str) -> DataFrame:
    """Standings with every pick voided that was submitted after its match had kicked off."""
    pool = _pool(spark, path)
    raw = pool.raw
    questions, rows = forms.prepared_rows(raw.form_rows, raw.form_headers, raw.name_aliases, pool.matches,
                                          carry=("submitted_at",))
    refuse_if_any(forms.form_violations(rows, questions), "predictions load refused")
    picks = forms.submitted_predictions(forms.participants_from_rows(rows), rows, pool.teams, questions, ("submitted_at",))
    return reports.deadline_standings(picks, pool.outcomes)


def standings_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.standings_summary(_pool(spark, path).leaderboard)


def participant_names(spark: SparkSession, path: str) -> DataFrame:
    return reports.participant_names(_pool(spark, path).scored)


def match_order(spark: SparkSession, path: str) -> DataFrame:
    return reports.match_order(_pool(spark, path).scored)


def participant_explorer(spark: SparkSession, path: str) -> DataFrame:
    """The explorer for participant id 0 in the group phase."""
    return reports.participant_explorer(_pool(spark, path).scored, 0, S.PHASE_GROUP)


def explorer_rows(spark: SparkSession, path: str) -> DataFrame:
    return reports.explorer_rows(_pool(spark, path).scored)


def pick_matrix_group(spark: SparkSession, path: str) -> DataFrame:
    return reports.pick_matrix(_pool(spark, path).scored, last=S.GROUP_LAST_MATCH)


def pick_matrix_knockout(spark: SparkSession, path: str) -> DataFrame:
    return reports.pick_matrix(_pool(spark, path).scored, first=S.KNOCKOUT_FIRST_MATCH)


def match_hit_rate(spark: SparkSession, path: str) -> DataFrame:
    return reports.match_hit_rate(_pool(spark, path).scored)


def points_by_stage(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return reports.points_by_stage(pool.scored, pool.matches)


def team_pick_popularity(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return reports.team_pick_popularity(pool.scored, pool.teams)


def max_possible_points(spark: SparkSession, path: str) -> DataFrame:
    return reports.max_possible_points(_pool(spark, path).scored)


def points_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return reports.points_percentiles(_pool(spark, path).leaderboard)


def standings_by_matchday(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return reports.standings_by_matchday(pool.scored, pool.refreshed)


def participant_history(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """One participant's points and rank per match day; without a name, that of the first in `participant_names`."""
    pool = _pool(spark, path)
    if name is None:
        name = reports.participant_names(pool.scored).agg(F.min("name")).first()[0]
    history = reports.standings_by_matchday(pool.scored, pool.refreshed)
    return history.where(F.col("name") == name).select("matchday", "points", "posicion")


def rank_movement(spark: SparkSession, path: str) -> DataFrame:
    pool = _pool(spark, path)
    return reports.rank_movement(pool.scored, pool.refreshed)


def eliminated_participants(spark: SparkSession, path: str) -> DataFrame:
    """Who can no longer finish first, as of `RACE_AS_OF`."""
    pool = _pool(spark, path, RACE_AS_OF)
    return elimination.eliminated_participants(pool.scored, pool.outcomes)


def open_match_scenarios(spark: SparkSession, path: str) -> DataFrame:
    """How many could still finish first after each ending of each open match, as of `RACE_AS_OF`."""
    pool = _pool(spark, path, RACE_AS_OF)
    return elimination.open_match_scenarios(pool.scored, pool.outcomes)
