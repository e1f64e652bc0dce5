"""The pool's derived tables as one lazy chain from the raw inputs.

`Pool` builds teams, matches, refreshed matches, participants, predictions,
scored picks and the leaderboard on demand, each once, so a report pulls in
exactly the plan it needs and Catalyst prunes the rest. Nothing is written;
the jobs in `plans.pipeline` persist the same frames to the table store.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from poolcast.operators.checks import refuse_if_any
from poolcast.plans import forms, results, schedule, scoring
from poolcast.session import sized
from poolcast.sources.raw import RawInputs


class Pool:
    def __init__(self, raw: RawInputs, as_of: str, opts: forms.FormOptions = forms.DEFAULT):
        self.raw = raw
        self.as_of = as_of
        self.opts = opts

    @cached_property
    def teams(self) -> DataFrame:
        """Seeded teams: the team sheet as it is on a fresh start."""
        return self.raw.team_sheet

    @cached_property
    def matches(self) -> DataFrame:
        """Matches as the schedule load stores them, before any refresh."""
        return sized(schedule.load_matches(self.raw.fixture_sheet, self.raw.feed_docs, self.raw.team_sheet), "matches")

    @cached_property
    def parsed_payloads(self) -> DataFrame:
        return results.parse_result_payloads(self.raw.result_payloads)

    @cached_property
    def resolved(self) -> DataFrame:
        due_window = results.landed_until(self.raw.result_payloads, self.as_of)
        return results.resolve_results(self.matches, results.parse_result_payloads(due_window), self.as_of)

    @cached_property
    def refreshed(self) -> DataFrame:
        return sized(results.apply_results(self.matches, self.resolved), "refreshed")

    @cached_property
    def prediction_load(self) -> forms.PredictionLoad:
        """The candidate predictions; forms that the predictions load refuses are refused here too."""
        prepared = forms.prepared_rows(self.raw.form_rows, self.raw.form_headers, self.raw.name_aliases,
                                       self.matches, self.opts)
        refuse_if_any(forms.form_violations(prepared[1], prepared[0], self.opts), "predictions load refused")
        return forms.build_predictions(self.raw.form_rows, self.raw.form_headers, self.raw.name_aliases,
                                       self.teams, self.matches, self.opts, prepared)

    @property
    def participants(self) -> DataFrame:
        return self.prediction_load.participants

    @property
    def predictions(self) -> DataFrame:
        """Predictions with the participant's name carried along."""
        return self.prediction_load.predictions

    @cached_property
    def outcomes(self) -> DataFrame:
        return scoring.match_outcomes(self.refreshed, self.teams)

    @cached_property
    def outcomes_before_refresh(self) -> DataFrame:
        return scoring.match_outcomes(self.matches, self.teams)

    @property
    def submitted(self) -> DataFrame:
        """Predictions that are not pending: what scoring reads."""
        return self.prediction_load.submitted

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.score_pool(self.submitted, self.outcomes)

    @cached_property
    def leaderboard(self) -> DataFrame:
        return scoring.leaderboard(self.scored)
