"""Who can still finish first, and which results of the open matches allow it.

The open matches may end in any way: home win, away win or draw. A pattern
holds a participant's picks on them, two bits per match, 0 where no pick could
score. An outcome vector is a pattern without zeros.

For a participant X, turning a match that X picked to X's pick adds a point to
X and at most one to anyone else. So X can finish first exactly if X does so
under a vector that agrees with all of X's picks, and X can do so with one
match ending otherwise exactly if such a vector agrees with all other picks.
Only those vectors are looked up.

The best score per vector is built one pair of matches at a time from the
participants, collapsed to one row per pattern. Nobody ends below the points
the leader already has, so rows that cannot pass them are dropped on the way.
What remains grows with the contenders and at most with 3 to the power of the
open matches, never with pairs of participants.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolcast import settings as S
from poolcast.session import sized

HOME, AWAY, DRAW = 1, 2, 3
MOST_OPEN = 31  # patterns of 64 bits hold so many matches
_AT_ONCE = 2  # matches settled per aggregation
_LOW_BITS = 0x5555555555555555


class TooManyOpenMatchesError(ValueError):
    """More matches are open than a pattern can hold."""


def open_matches(outcomes: DataFrame) -> list[str]:
    """Ids of the matches without a result, in order: at most the fixtures."""
    found = sorted(r.forms_match_id for r in outcomes.where(F.col("result").isNull()).select("forms_match_id").collect())
    if len(found) > MOST_OPEN:
        raise TooManyOpenMatchesError(f"{len(found)} matches are open; at most {MOST_OPEN} can be searched")
    return found


def _picked(pattern: Column) -> Column:
    """How many matches of a pattern hold a pick."""
    return F.bit_count(pattern.bitwiseOR(F.shiftrightunsigned(pattern, 1)).bitwiseAND(F.lit(_LOW_BITS)))


def _ending(pattern: str, match: int) -> Column:
    return F.shiftrightunsigned(F.col(pattern), 2 * match).bitwiseAND(F.lit(3))


def standing_patterns(scored: DataFrame, open_ids: list[str]) -> DataFrame:
    """One row per name: current points, pattern over the open matches, and the most points it can reach."""
    code = (F.when(F.col("spa_pred") == F.col("spa_home_team"), HOME)
            .when(F.col("spa_pred") == F.col("spa_away_team"), AWAY)
            .when(F.col("spa_pred") == S.DRAW_ES, DRAW).otherwise(0))
    bits = F.lit(0).cast("long")
    for i, match in enumerate(open_ids):
        bits = F.when(F.col("forms_match_id") == match, F.shiftleft(code.cast("long"), 2 * i)).otherwise(bits)
    found = scored.groupBy("name").agg(F.sum("points").cast("long").alias("current"), F.bit_or(bits).alias("pattern"))
    return found.withColumn("max_points", F.col("current") + _picked(F.col("pattern")))


def best_scores(classes: DataFrame, width: int, floor: int) -> DataFrame:
    """The best final score per outcome vector, as `key` and `best`; vectors where it is `floor` may be absent."""
    table = classes.select(F.col("pattern").alias("key"), F.col("current").alias("best"))
    for start in range(0, width, _AT_ONCE):
        matches = range(start, min(start + _AT_ONCE, width))
        cleared = F.col("key").bitwiseAND(F.lit(~sum(3 << 2 * m for m in matches)))
        endings = [F.struct((cleared + sum(e << 2 * m for m, e in zip(matches, ends))).alias("key"),
                            (F.col("best") + sum((_ending("key", m) == e).cast("int") for m, e in zip(matches, ends))).alias("best"))
                   for ends in product((HOME, AWAY, DRAW), repeat=len(matches))]
        to_come = _picked(F.shiftrightunsigned(F.col("e.key"), 2 * matches.stop))
        table = (table.select(F.explode(F.array(*endings)).alias("e")).where(F.col("e.best") + to_come > floor)
                 .select("e.*").groupBy("key").agg(F.max("best").alias("best")))
    return sized(table, "best-scores")


def _completed(classes: DataFrame, width: int) -> DataFrame:
    """Each pattern with every outcome vector, `key`, that agrees with its picks."""
    out = classes.withColumn("key", F.col("pattern"))
    for i in range(width):
        free = F.array(*[F.lit(e << 2 * i).cast("long") for e in (HOME, AWAY, DRAW)])
        add = F.when(_ending("key", i) == 0, free).otherwise(F.array(F.lit(0).cast("long")))
        out = out.withColumn("_add", F.explode(add)).withColumn("key", F.col("key") + F.col("_add")).drop("_add")
    return out


class Race:
    """The search for one pool: `standing` by name, and the patterns that can finish first with their winning vectors."""

    def __init__(self, scored: DataFrame, outcomes: DataFrame):
        self.matches = outcomes
        self.open_ids = open_matches(outcomes)
        self.width = len(self.open_ids)
        self.standing = sized(standing_patterns(scored, self.open_ids), "standing-patterns")
        self.floor = self.standing.agg(F.max("current")).first()[0] or 0
        # Of names with one pattern only the first ones can win, and all of them do so together.
        alive = (self.standing.where(F.col("max_points") >= self.floor).groupBy("pattern")
                 .agg(F.max("current").alias("current")))
        self.alive = sized(alive, "contenders")
        self.best = best_scores(self.alive, self.width, self.floor)
        self.won = sized(self._winning(_completed(self.alive, self.width), F.col("current") + _picked(F.col("pattern"))), "won")

    def _winning(self, vectors: DataFrame, points: Column) -> DataFrame:
        """Those vectors under which nobody passes the pattern's `points`."""
        best = F.greatest(F.coalesce("best", F.lit(self.floor)), F.lit(self.floor))
        return (vectors.withColumn("_points", points).join(self.best, "key", "left")
                .where(F.col("_points") >= best).select("pattern", "current", "key"))

    def one_pick_wrong(self) -> DataFrame:
        """Winning vectors of the same patterns in which exactly one pick fails."""
        able = self.alive.join(self.won.select("pattern").distinct(), "pattern", "left_semi")
        flips = [F.when((_ending("pattern", i) != 0) & (_ending("pattern", i) != e),
                        F.col("key") + F.shiftleft(F.lit(e) - _ending("pattern", i), 2 * i))
                 for i in range(self.width) for e in (HOME, AWAY, DRAW)]
        if not flips:
            return self.won.limit(0)
        missed = _completed(able, self.width).withColumn("key", F.explode(F.array_compact(F.array(*flips))))
        return self._winning(missed, F.col("current") + _picked(F.col("pattern")) - 1)


def eliminated_participants(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every name with its current and its most possible points, and whether it can no longer finish first.

    A tie for first counts as finishing first.
    """
    race = Race(scored, outcomes)
    able = race.won.select("pattern", "current").distinct().withColumn("_able", F.lit(True))
    return (race.standing.join(able, ["pattern", "current"], "left")
            .select("name", "current", "max_points", F.col("_able").isNull().alias("eliminated")))


def open_match_scenarios(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per open match, how many names could still finish first after a home win, an away win and a draw."""
    race = Race(scored, outcomes)
    vectors = race.won.unionByName(race.one_pick_wrong())
    endings = F.array(*[F.struct(F.lit(m).alias("forms_match_id"), _ending("key", i).alias("ending"))
                        for i, m in enumerate(race.open_ids)]) if race.open_ids else F.expr(
                            "cast(array() as array<struct<forms_match_id: string, ending: bigint>>)")
    possible = vectors.select("pattern", "current", F.explode(endings).alias("e")).select("pattern", "current", "e.*").distinct()
    names = race.standing.groupBy("pattern", "current").agg(F.count("*").alias("names"))
    counts = possible.join(names, ["pattern", "current"]).groupBy("forms_match_id").agg(
        *[F.sum(F.when(F.col("ending") == e, F.col("names")).otherwise(0)).alias(column)
          for column, e in (("home", HOME), ("away", AWAY), ("draw", DRAW))])
    found = race.matches.where(F.col("result").isNull()).join(counts, "forms_match_id", "left")
    return found.select("forms_match_id", "spa_home_team", "spa_away_team",
                        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("home", "away", "draw")])
