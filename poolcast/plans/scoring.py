"""Scoring: outcomes per match, points per pick, totals per participant.

Matches and teams are small dimensions and are broadcast; predictions and
scored rows grow with the number of participants and are never collected.
The leaderboard is a grouped sum whose partial aggregation runs before the
shuffle, so only one row per participant and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolcast import settings as S
from poolcast.functions.outcomes import decode_outcome, points
from poolcast.session import sized

SCORED_COLUMNS = ["forms_match_id", "participant_id", "name", "spa_home_team", "spa_away_team",
                  "spa_pred", "spa_outcome", "points", "date"]


def match_outcomes(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Each match with its sides' Spanish names and its outcome written like a pick."""
    names = (teams.select("team_id", "spa_team"))
    home = names.select(F.col("team_id").alias("home_team_id"), F.col("spa_team").alias("spa_home_team"))
    away = names.select(F.col("team_id").alias("away_team_id"), F.col("spa_team").alias("spa_away_team"))
    out = matches.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
    return out.select("forms_match_id", "spa_home_team", "spa_away_team", "date",
                      decode_outcome(F.col("result"), F.col("spa_home_team"), F.col("spa_away_team"))
                      .alias("spa_outcome"), "stage", "result")


def ballots_in_order(ballots: DataFrame, participants: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per participant, in order, with its name and its submitted picks by kick-off, then match.

    `ballots` has one row per participant with all its picks. Names and picks
    meet in the shuffle that orders the participants.
    """
    by_kickoff = outcomes.select("forms_match_id", "date").orderBy("date", "forms_match_id").collect()  # at most the fixtures
    matches = F.array(*[F.lit(r.forms_match_id) for r in by_kickoff]).cast("array<string>")
    nothing = F.lit(None).cast("array<string>")
    picks = ballots.select("participant_id", F.lit(None).cast("string").alias("name"), F.col("picks.forms_match_id").alias("ids"),
                           F.col("picks.spa_pred").alias("picks"))
    names = participants.select("participant_id", "name", nothing.alias("ids"), nothing.alias("picks"))
    whole = (picks.unionByName(names).repartitionByRange("participant_id").groupBy("participant_id")
             .agg(F.max("name").alias("name"), *[F.first(c, ignorenulls=True).alias(c) for c in ("ids", "picks")])
             .sortWithinPartitions("participant_id"))
    placed = F.transform("ids", lambda m, i: F.struct(F.array_position(matches, m).alias("place"), m.alias("forms_match_id"),
                                                      F.get("picks", i).alias("spa_pred")))
    return whole.select("participant_id", "name", F.filter(F.sort_array(placed), lambda p: p["spa_pred"] != S.PENDING).alias("picks"))


def listed(ballots: DataFrame, matches: list[str] | None = None, others: bool = False) -> DataFrame:
    """The picks of `ballots_in_order`, one row each and in its order; with `matches` only theirs, or with `others` all but theirs."""
    picks = F.col("picks")
    if matches is not None:
        picks = F.filter(picks, lambda p: p["forms_match_id"].isin(matches) != F.lit(others))
    return ballots.select("participant_id", "name", F.inline(picks)).drop("place")


def submitted_in_order(ballots: DataFrame, participants: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every submitted pick with its participant's name, ordered by participant, then kick-off, then match."""
    return listed(ballots_in_order(ballots, participants, outcomes))


def weeks(matches: DataFrame) -> dict[str, list[str]]:
    """Match ids by the Monday of their kick-off's week (at most the fixtures); those without a kick-off are under ''."""
    monday = F.coalesce(F.date_trunc("week", "date").cast("date").cast("string"), F.lit(""))
    found = matches.groupBy(monday.alias("week")).agg(F.sort_array(F.collect_list("forms_match_id")).alias("ids")).collect()
    return {r.week: r.ids for r in sorted(found)}


def score_pool(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every submitted pick with its match's outcome and its points.

    `predictions` carries `name`. A pending pick is not scored; a pick for an
    unsettled match scores 0; comparison is exact text. The picks keep their order.
    """
    submitted = predictions.where(F.col("spa_pred") != S.PENDING)
    # One row per stored match: bounded by the fixture sheet.
    small = sized(outcomes.select("forms_match_id", "spa_home_team", "spa_away_team", "spa_outcome", "date"))
    scored = submitted.join(F.broadcast(small), "forms_match_id", "left")
    return scored.select("forms_match_id", F.col("participant_id").cast("int"), "name", "spa_home_team",
                         "spa_away_team", "spa_pred", "spa_outcome",
                         points(F.col("spa_pred"), F.col("spa_outcome")).alias("points"), "date")


def participant_totals(scored: DataFrame) -> DataFrame:
    """Total points per participant id and name (the id is kept to break name ties)."""
    return scored.groupBy("participant_id", "name").agg(F.sum("points").cast("bigint").alias("total_points"))


def leaderboard(scored: DataFrame) -> DataFrame:
    return participant_totals(scored).select("name", "total_points")


def leaderboard_order() -> list:
    """The written order of `leaderboard`: points descending, then name."""
    return [F.col("total_points").desc(), F.col("name")]
