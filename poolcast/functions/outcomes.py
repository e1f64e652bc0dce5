"""Match results, outcomes and pick codes as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from poolcast import settings as S


def document_result(usable: Column, status: Column, duration: Column, winner: Column,
                    ft_home: Column, ft_away: Column) -> Column:
    """The result a parsed result document settles its match with, or null.

    Only a usable FINISHED document yields a result. After a penalty shoot-out
    the full-time score decides (a level or missing score yields nothing);
    otherwise the document's winner is taken as long as a duration is present.
    """
    shootout = (F.when(ft_home > ft_away, F.lit(S.HOME_TEAM))
                .when(ft_home < ft_away, F.lit(S.AWAY_TEAM)))
    decided = (F.when(duration == S.PENALTY_SHOOTOUT, shootout)
               .when(duration.isNotNull(), winner))
    return F.when(usable & (status == S.FINISHED), decided)


def decode_outcome(result: Column, spa_home: Column, spa_away: Column) -> Column:
    """Write a stored result the way picks are written (Spanish name or Empate)."""
    return (F.when(result == S.DRAW, F.lit(S.DRAW_ES))
            .when(result == S.HOME_TEAM, spa_home)
            .when(result == S.AWAY_TEAM, spa_away))


def points(spa_pred: Column, spa_outcome: Column) -> Column:
    """One point for an exact match of pick and outcome, otherwise zero."""
    return F.when(spa_pred == spa_outcome, F.lit(1)).otherwise(F.lit(0)).cast("int")


def pick_code(spa_pred: Column, spa_home: Column, spa_away: Column) -> Column:
    """L for the home side, V for the away side, E for a draw, else null."""
    return (F.when(spa_pred == spa_home, F.lit(S.CODE_HOME))
            .when(spa_pred == spa_away, F.lit(S.CODE_AWAY))
            .when(spa_pred == S.DRAW_ES, F.lit(S.CODE_DRAW)))


def match_label(spa_home: Column, spa_away: Column) -> Column:
    """`<home> vs <away>`; null when either side is unknown."""
    return F.concat(spa_home, F.lit(" vs "), spa_away)
