"""Standings, explorer, matrices and pool analytics over the scored picks.

Every report is a grouped aggregation or a per-participant window over
`scored` (one row per submitted pick). Global orders (positions, ids) use the
range-partitioned numbering of `operators.ordering`; ranks with gaps come from
the small score histogram. Only match-level lists (at most one entry per
fixture or match day) are brought to the driver, to lay out columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolcast import settings as S
from poolcast.functions.outcomes import match_label, pick_code, points
from poolcast.functions.timefmt import format_kickoff, local_date, parse_form_time
from poolcast.operators.ordering import number_rows, rank_with_gaps
from poolcast.session import sized


_PICK, _POINT = 8, 4  # parts of a matrix cell's number


class MissingBoundError(ValueError):
    """A matrix slice bound is not among the scored matches."""


# ---- standings --------------------------------------------------------------

def standings(leaderboard: DataFrame) -> DataFrame:
    """Rank with gaps after ties plus a running number (points desc, then name)."""
    numbered = number_rows(leaderboard.select("name", "total_points"),
                           [F.col("total_points").desc(), F.col("name")], "numero", start=1)
    ranked = rank_with_gaps(numbered, "total_points", "posicion")
    return ranked.select(F.col("posicion").cast("int"), F.col("name").alias("nombre"),
                         F.col("total_points").alias("aciertos"), F.col("numero").cast("int"))


def deadline_standings(picks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Standings without the picks that were submitted after their own match had kicked off.

    `picks` carries `submitted_at` of the sheet row that each pick comes from.
    A submission at the very kick-off, or at an unreadable time, is not late.
    Names whose picks are all late stay, with no points.
    """
    settled = sized(outcomes.select("forms_match_id", "spa_outcome", "date"))
    late = F.coalesce(parse_form_time(F.col("submitted_at")) > F.col("date"), F.lit(False))
    scored = (picks.join(settled, "forms_match_id", "left")
              .select("name", late.alias("late"), points(F.col("spa_pred"), F.col("spa_outcome")).alias("points")))
    totals = scored.groupBy("name").agg(
        F.sum(F.when(~F.col("late"), F.col("points")).otherwise(0)).alias("points"),
        F.count_if("late").alias("late_picks"),
        F.sum(F.when(F.col("late"), F.col("points")).otherwise(0)).alias("late_points"))
    totals = sized(totals, "deadline-totals")
    return rank_with_gaps(totals, "points", "posicion").select("posicion", "name", "points", "late_picks", "late_points")


def standings_summary(leaderboard: DataFrame) -> DataFrame:
    """Number of ranked participants and the leader (ties go to the smallest name)."""
    key = F.struct((-F.col("total_points")).alias("p"), F.col("name").alias("n"))
    return leaderboard.agg(F.count("*").cast("bigint").alias("participantes"),
                           F.min_by("name", key).alias("lider"))


def participant_names(scored: DataFrame) -> DataFrame:
    return scored.select("name").distinct().orderBy("name")


def points_percentiles(leaderboard: DataFrame, ps: tuple[float, ...] = (0.5, 0.9, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of total points; each value is one of the totals."""
    approx = F.percentile_approx("total_points", F.array(*[F.lit(p) for p in ps]), accuracy)
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), approx.alias("points"))
    return (leaderboard.agg(pairs.alias("z")).select(F.explode("z").alias("z"))
            .select(F.col("z.p").cast("double").alias("p"), F.col("z.points").cast("bigint").alias("points")))


# ---- explorer ---------------------------------------------------------------

def _phase_position() -> F.Column:
    """Position of a pick among its participant's picks by kick-off, then match id.

    Partitioned by name (one name per participant), which is how the scored
    picks are already distributed after matching sheet rows to participants,
    so the window needs no further shuffle.
    """
    return F.row_number().over(Window.partitionBy("name").orderBy("date", "forms_match_id"))


def _explorer_columns(df: DataFrame) -> list:
    return [format_kickoff(F.col("date")).alias("fecha"), F.col("name").alias("nombre"),
            F.col("forms_match_id").alias("id"),
            match_label(F.col("spa_home_team"), F.col("spa_away_team")).alias("partido"),
            F.col("spa_pred").alias("prediccion"), F.col("spa_outcome").alias("resultado"),
            F.col("points").alias("puntos")]


def explorer_rows(scored: DataFrame, group_size: int = S.GROUP_PHASE_SIZE) -> DataFrame:
    """Every scored pick with display fields; a participant's first picks by kick-off are the group phase."""
    pos = scored.withColumn("_pos", _phase_position())
    fase = F.when(F.col("_pos") <= group_size, F.lit(S.PHASE_GROUP)).otherwise(F.lit(S.PHASE_KNOCKOUT))
    return pos.select(*_explorer_columns(pos), fase.alias("fase"))


def phase_rows(mine: DataFrame, phase: str, group_size: int = S.GROUP_PHASE_SIZE) -> DataFrame:
    """One participant's scored picks in one phase, ordered by kick-off."""
    mine = mine.withColumn("_pos", _phase_position())
    keep = F.col("_pos") <= group_size if phase == S.PHASE_GROUP else F.col("_pos") > group_size
    return mine.where(keep).orderBy("_pos").select(*_explorer_columns(mine))


def participant_explorer(scored: DataFrame, participant_id: int, phase: str = S.PHASE_GROUP,
                         group_size: int = S.GROUP_PHASE_SIZE) -> DataFrame:
    """The picks of the participant with an id in one phase."""
    return phase_rows(scored.where(F.col("participant_id") == participant_id), phase, group_size)


# ---- matrices ---------------------------------------------------------------

def match_order(scored: DataFrame) -> DataFrame:
    """Matches present in `scored`, numbered by kick-off then id (a small table)."""
    per_match = scored.groupBy("forms_match_id").agg(F.min("date").alias("date"))
    return per_match.withColumn("orden", F.row_number().over(Window.orderBy("date", "forms_match_id")).cast("int"))


def pick_matrix(scored: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Participant x match grid of pick codes, points and correctness, in long form.

    The slice keeps matches whose kick-off position lies between the positions
    of `first` and `last` (inclusive, either may be open). A bound that is not
    a scored match is an error.
    """
    order = {r.forms_match_id: r.orden for r in match_order(scored).collect()}
    lo, hi = 1, len(order)
    for bound, is_first in ((first, True), (last, False)):
        if bound is None:
            continue
        if bound not in order:
            raise MissingBoundError(f"matrix bound {bound!r} is not among the scored matches")
        lo, hi = (order[bound], hi) if is_first else (lo, order[bound])
    sliced = sorted((o, m) for m, o in order.items() if lo <= o <= hi)
    ids = [m for _, m in sliced]
    codes = (S.CODE_HOME, S.CODE_AWAY, S.CODE_DRAW)
    code = pick_code(F.col("spa_pred"), F.col("spa_home_team"), F.col("spa_away_team"))
    # A cell is one number: a pick (8), its point (4) and the place of its code. Sums of numbers are combined before
    # the shuffle, so a name travels as one short row. A second pick for a match reaches 2 * _PICK and fails.
    place = reduce(lambda other, i: F.when(code == codes[i], i + 1).otherwise(other), range(len(codes)), F.lit(0))
    cell = F.lit(_PICK) + F.col("points") * _POINT + place
    sums = [F.sum(F.when(F.col("forms_match_id") == m, cell)).alias(f"_m{o}") for o, m in sliced]
    per_name = scored.groupBy("name").agg(*sums) if sums else scored.select("name").distinct()
    columns = F.array(*[F.struct(F.lit(m).alias("id"), F.lit(o).cast("int").alias("orden"), F.col(f"_m{o}").alias("cell"))
                        for o, m in sliced]) \
        if sliced else F.array().cast("array<struct<id:string,orden:int,cell:bigint>>")
    grid = per_name.select("name", F.explode(columns).alias("c"))
    failure = F.raise_error(F.concat(F.lit("duplicate matrix cell for "), F.col("name"))).cast("bigint")
    cell = F.when(F.col("c.cell") >= 2 * _PICK, failure).otherwise(F.col("c.cell"))
    grid = grid.select("name", "c.id", "c.orden", cell.alias("cell"))
    puntos = F.col("cell").bitwiseAND(F.lit(_POINT)) / _POINT
    named = F.get(F.array(F.lit(None), *[F.lit(c) for c in codes]), F.col("cell").bitwiseAND(F.lit(_POINT - 1)).cast("int"))
    return grid.select(F.col("name").alias("participante"), "id", "orden", named.alias("prediccion"),
                       puntos.cast("int").alias("puntos"), F.coalesce(puntos == 1, F.lit(False)).alias("acierto"))


# ---- pool analytics ---------------------------------------------------------

def match_hit_rate(scored: DataFrame) -> DataFrame:
    settled = scored.where(F.col("spa_outcome").isNotNull())
    return (settled.groupBy("forms_match_id")
            .agg(F.count("*").alias("picks"), F.sum("points").cast("bigint").alias("correct"))
            .withColumn("rate", (F.col("correct") / F.col("picks")).cast("double")))


def points_by_stage(scored: DataFrame, matches: DataFrame) -> DataFrame:
    stages = sized(matches.select("forms_match_id", "stage"))
    return (scored.join(stages, "forms_match_id", "left").groupBy("name", "stage")
            .agg(F.count("*").alias("picks"), F.sum("points").cast("bigint").alias("points")))


def team_pick_popularity(scored: DataFrame, teams: DataFrame) -> DataFrame:
    per_pick = (scored.groupBy(F.col("spa_pred").alias("spa_team"))
                .agg(F.count("*").alias("picks"), F.sum("points").cast("bigint").alias("correct")))
    return (teams.select("team_id", "spa_team").join(per_pick, "spa_team", "left")
            .select("team_id", "spa_team", F.coalesce("picks", F.lit(0)).cast("bigint").alias("picks"),
                    F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct")))


def max_possible_points(scored: DataFrame) -> DataFrame:
    """Current points plus open picks that can still score (a team of the match or a draw)."""
    can_score = (F.col("spa_outcome").isNull()
                 & ((F.col("spa_pred") == F.col("spa_home_team")) | (F.col("spa_pred") == F.col("spa_away_team"))
                    | (F.col("spa_pred") == S.DRAW_ES)))
    agg = scored.groupBy("participant_id", "name").agg(
        F.sum("points").cast("bigint").alias("current"),
        F.count(F.when(can_score, True)).cast("bigint").alias("open_picks"))
    return agg.select("name", "current", "open_picks", (F.col("current") + F.col("open_picks")).alias("max_points"))


def match_days(matches: DataFrame, zone: str = S.DISPLAY_TZ) -> list:
    """Local calendar days of settled kick-offs, ascending (at most one per match)."""
    days = matches.where(F.col("result").isNotNull()).select(local_date(F.col("date"), zone).alias("d")).distinct()
    return sorted(r.d for r in days.collect() if r.d is not None)


def _cumulative_by_day(scored: DataFrame, days: list, zone: str) -> DataFrame:
    """One row per participant with points up to each day, as plain sums (partial-aggregated)."""
    day = local_date(F.col("date"), zone)
    sums = [F.sum(F.when(day <= F.lit(d), F.col("points")).otherwise(F.lit(0))).cast("bigint").alias(f"_d{i}")
            for i, d in enumerate(days)]
    return scored.groupBy("participant_id", "name").agg(*sums) if sums else \
        scored.select("participant_id", "name").distinct()


def standings_by_matchday(scored: DataFrame, matches: DataFrame, zone: str = S.DISPLAY_TZ,
                          days: list | None = None) -> DataFrame:
    """Cumulative points and rank (gaps after ties) of every participant at each match day."""
    days = match_days(matches, zone) if days is None else days
    wide = _cumulative_by_day(scored, days, zone)
    if not days:
        return scored.sparkSession.createDataFrame([], "name string, matchday date, points bigint, posicion int")
    per_day = F.array(*[F.struct(F.lit(d).alias("matchday"), F.col(f"_d{i}").alias("points"))
                        for i, d in enumerate(days)])
    long = wide.select("name", F.explode(per_day).alias("x")).select("name", "x.matchday", "x.points")
    ranked = rank_with_gaps(long, "points", "posicion", by=["matchday"])
    return ranked.select("name", "matchday", "points", "posicion")


def rank_movement(scored: DataFrame, matches: DataFrame, zone: str = S.DISPLAY_TZ) -> DataFrame:
    """Rank on the last match day and the one before; positive change is an improvement."""
    days = match_days(matches, zone)[-2:]
    wide = _cumulative_by_day(scored, days, zone)
    now_col, before_col = (f"_d{len(days) - 1}", f"_d{len(days) - 2}") if days else (None, None)
    if now_col is None:
        return wide.select("name", F.lit(None).cast("int").alias("rank_before"),
                           F.lit(None).cast("int").alias("rank_now"), F.lit(None).cast("int").alias("change"))
    out = rank_with_gaps(wide, now_col, "rank_now")
    if len(days) == 2:
        out = rank_with_gaps(out, before_col, "rank_before")
    else:
        out = out.withColumn("rank_before", F.lit(None).cast("int"))
    return out.select("name", F.col("rank_before").cast("int"), F.col("rank_now").cast("int"),
                      (F.col("rank_before") - F.col("rank_now")).cast("int").alias("change"))


# ---- pick audits (on predictions) -------------------------------------------

def pending_picks(participants: DataFrame, submitted: DataFrame, questions: int) -> DataFrame:
    """Per participant, registered questions still pending and answered.

    Counted from the submitted picks only: pending is the number of registered
    questions minus the submitted ones, so the full participant x question
    grid is never built.
    """
    counts = submitted.groupBy("participant_id").agg(F.count("*").alias("submitted"))
    done = F.coalesce("submitted", F.lit(0)).cast("bigint")
    return (participants.join(counts.hint("merge"), "participant_id", "left")
            .select("participant_id", "name", (F.lit(questions) - done).cast("bigint").alias("pending"),
                    done.alias("submitted")))


def unknown_picks(predictions: DataFrame, teams: DataFrame) -> DataFrame:
    names = (teams.select(F.col("spa_team").alias("spa_pred")).distinct())
    return (predictions.where(~F.col("spa_pred").isin(S.PENDING, S.DRAW_ES))
            .join(names, "spa_pred", "left_anti").select("participant_id", "forms_match_id", "spa_pred"))


def off_fixture_picks(predictions: DataFrame, outcomes: DataFrame, teams: DataFrame) -> DataFrame:
    names = (teams.select(F.col("spa_team").alias("spa_pred")).distinct())
    sides = sized(outcomes.select("forms_match_id", "spa_home_team", "spa_away_team"))
    return (predictions.join(names, "spa_pred", "left_semi").join(sides, "forms_match_id", "left")
            .where(~F.col("spa_pred").eqNullSafe(F.col("spa_home_team"))
                   & ~F.col("spa_pred").eqNullSafe(F.col("spa_away_team")))
            .select("participant_id", "forms_match_id", "spa_pred"))


def pick_distribution(submitted: DataFrame, outcomes: DataFrame, labels: list[str],
                      participants: int) -> DataFrame:
    """How the pool picked each registered match: home, away, draw, other and pending.

    Built from the submitted picks only: every participant has one prediction
    per registered question, so the pending count is the number of
    participants minus the answered picks, and the full grid is never built.
    """
    spark = submitted.sparkSession
    sides = sized(outcomes.select("forms_match_id", "spa_home_team", "spa_away_team"))
    p = F.col("spa_pred")
    home = p == F.col("spa_home_team")
    away = ~F.coalesce(home, F.lit(False)) & (p == F.col("spa_away_team"))
    draw = p == S.DRAW_ES

    def cnt(c):
        return F.count(F.when(F.coalesce(c, F.lit(False)), True)).cast("bigint")

    agg = (submitted.join(sides, "forms_match_id", "left").groupBy("forms_match_id")
           .agg(cnt(home).alias("home"), cnt(away).alias("away"), cnt(draw).alias("draw"),
                F.count("*").cast("bigint").alias("_answered")))
    # One row per registered question (a fixture-sized list), answered or not.
    questions = spark.createDataFrame([(label,) for label in labels], "forms_match_id string")
    out = questions.join(agg, "forms_match_id", "left")
    zero = F.lit(0).cast("bigint")
    h, a, d, n = (F.coalesce(F.col(c), zero) for c in ("home", "away", "draw", "_answered"))
    return out.select("forms_match_id", h.alias("home"), a.alias("away"), d.alias("draw"),
                      (n - h - a - d).alias("other"), (F.lit(participants).cast("bigint") - n).alias("pending"))
