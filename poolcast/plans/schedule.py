"""Schedule load: reconcile the hand-kept fixture sheet with landed feed fetches.

A fixture is stored the first time a fetch carries an element with exactly
its home name, away name and stage, and it keeps that fetch's kick-off and
winner for good. Processing fetches one by one in time order is therefore the
same as taking, per fixture, its earliest matching fetch, which is one join
and one small aggregation instead of a loop. The feed and the schedule are
small dimensions (fixtures x fetches); the work is broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolcast import settings as S
from poolcast.functions.timefmt import parse_instant
from poolcast.operators import checks
from poolcast.session import sized

MATCH_COLUMNS = ["forms_match_id", "stage", "home_team_id", "away_team_id", "api_match_id", "date", "result"]
PLACEHOLDER = "-"


def distinct_fetches(feed_docs: DataFrame) -> DataFrame:
    """One row per fetch: landed copies share `fetched_at` and are identical."""
    return feed_docs.dropDuplicates(["fetched_at"])


def _flatten(fetches: DataFrame) -> DataFrame:
    m = F.col("m")
    return (fetches.select("fetched_at", F.explode("matches").alias("m"))
            .select("fetched_at",
                    m["id"].alias("api_match_id"),
                    parse_instant(m["utcDate"]).alias("date"),
                    m["status"].alias("status"),
                    m["stage"].alias("stage"),
                    m["homeTeam"]["name"].alias("home_team"),
                    m["awayTeam"]["name"].alias("away_team"),
                    m["score"]["winner"].alias("winner"),
                    m["score"]["duration"].alias("duration")))


def feed_matches(feed_docs: DataFrame) -> DataFrame:
    """Every fetch flattened to one row per fetch and match, kick-off typed."""
    return _flatten(distinct_fetches(feed_docs))


def latest_feed_matches(feed_docs: DataFrame) -> DataFrame:
    """The fixtures as the newest fetch shows them."""
    newest = feed_docs.agg(F.max("fetched_at").alias("fetched_at"))
    latest = distinct_fetches(feed_docs.join(sized(newest), "fetched_at", "left_semi"))
    return _flatten(latest).drop("fetched_at")


def fixture_feed_matches(fixture_sheet: DataFrame, feed: DataFrame) -> DataFrame:
    """Fixture rows joined to every feed element with the same names and stage.

    The comparison is exact (case and spaces count) and a null never matches.
    """
    fixtures = (fixture_sheet.select("forms_match_id", "home_team", "away_team", "stage"))
    return feed.join(fixtures, ["home_team", "away_team", "stage"], "inner")


def _team_ids(rows: DataFrame, team_sheet: DataFrame) -> DataFrame:
    teams = (team_sheet.select("team_id", "eng_team"))
    home = teams.select(F.col("eng_team").alias("home_team"), F.col("team_id").alias("home_team_id"))
    away = teams.select(F.col("eng_team").alias("away_team"), F.col("team_id").alias("away_team_id"))
    return rows.join(home, "home_team", "left").join(away, "away_team", "left")


def first_matches(fixture_sheet: DataFrame, feed_docs: DataFrame, team_sheet: DataFrame) -> DataFrame:
    """Each fixture as its earliest matching fetch carries it, plus `fetched_at`.

    Ties inside one fetch (two elements for one fixture) are all kept, so the
    key checks see and refuse them.
    """
    matched = fixture_feed_matches(fixture_sheet, feed_matches(feed_docs))
    first = F.rank().over(Window.partitionBy("forms_match_id").orderBy("fetched_at"))
    earliest = matched.withColumn("_first", first).where("_first = 1").drop("_first")
    with_ids = _team_ids(earliest, team_sheet)
    return with_ids.select(*MATCH_COLUMNS[:-1], F.col("winner").alias("result"), "fetched_at")


def load_matches(fixture_sheet: DataFrame, feed_docs: DataFrame, team_sheet: DataFrame,
                 stored: DataFrame | None = None) -> DataFrame:
    """The matches to append: first matches not stored yet (all of them on a fresh start)."""
    new = first_matches(fixture_sheet, feed_docs, team_sheet).select(*MATCH_COLUMNS)
    if stored is not None:
        new = new.join(stored.select("forms_match_id"), "forms_match_id", "left_anti")
    return new


def match_load_history(fixture_sheet: DataFrame, feed_docs: DataFrame, team_sheet: DataFrame) -> DataFrame:
    """For each stored match, the fetch that first stored it and that fetch's number."""
    numbered = (distinct_fetches(feed_docs).select("fetched_at")
                .withColumn("fetch_number", F.row_number().over(Window.orderBy("fetched_at"))))
    first = first_matches(fixture_sheet, feed_docs, team_sheet).select("forms_match_id", "fetched_at").distinct()
    return (first.join(sized(numbered), "fetched_at")
            .select("forms_match_id", F.col("fetched_at").alias("loaded_at"), F.col("fetch_number").cast("int")))


def load_counts(fixture_sheet: DataFrame, feed_docs: DataFrame, team_sheet: DataFrame) -> DataFrame:
    """Per fetch: elements carried, fixtures matched, matches newly stored."""
    fetches = distinct_fetches(feed_docs).select("fetched_at", F.size("matches").cast("bigint").alias("elements"))
    matched = (fixture_feed_matches(fixture_sheet, feed_matches(feed_docs))
               .groupBy("fetched_at").agg(F.countDistinct("forms_match_id").alias("matched")))
    stored = (first_matches(fixture_sheet, feed_docs, team_sheet)
              .groupBy("fetched_at").agg(F.countDistinct("forms_match_id").alias("stored")))
    return (fetches.join(matched, "fetched_at", "left").join(stored, "fetched_at", "left")
            .select("fetched_at", "elements",
                    F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                    F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored")))


def unloaded_fixtures(fixture_sheet: DataFrame, matches: DataFrame) -> DataFrame:
    """Schedule fixtures that never reach the matches table, with the reason."""
    placeholder = (F.col("home_team") == PLACEHOLDER) | (F.col("away_team") == PLACEHOLDER)
    missing = fixture_sheet.join(matches.select("forms_match_id"), "forms_match_id", "left_anti")
    return missing.select("forms_match_id", "stage",
                          F.when(F.coalesce(placeholder, F.lit(False)), F.lit("placeholder"))
                          .otherwise(F.lit("no_feed_match")).alias("reason"))


def feed_kickoff_changes(matches: DataFrame, feed_docs: DataFrame) -> DataFrame:
    """Stored matches whose kick-off in the newest fetch differs from the stored one."""
    latest = latest_feed_matches(feed_docs).select("api_match_id", F.col("date").alias("feed_date"))
    return (matches.select("forms_match_id", "api_match_id", F.col("date").alias("stored_date"))
            .join(latest, "api_match_id", "inner")
            .where(F.col("feed_date").isNotNull() & ~F.col("feed_date").eqNullSafe(F.col("stored_date")))
            .select("forms_match_id", "stored_date", "feed_date"))


def feed_result_mismatches(matches: DataFrame, feed_docs: DataFrame) -> DataFrame:
    """Stored results that differ (nulls compared as values) from the newest fetch's winner."""
    latest = latest_feed_matches(feed_docs).select("api_match_id", F.col("winner").alias("feed_winner"))
    return (matches.select("forms_match_id", "api_match_id", F.col("result").alias("stored_result"))
            .join(latest, "api_match_id", "left")
            .where(~F.col("stored_result").eqNullSafe(F.col("feed_winner")))
            .select("forms_match_id", "stored_result", "feed_winner"))


# ---- declared rules of the two tables this load writes ----------------------

def team_violations(teams: DataFrame) -> DataFrame:
    key = ["team_id"]
    return checks.union_all([
        checks.not_null(teams, "teams", key, ["team_id", "eng_team", "spa_team"]),
        checks.max_length(teams, "teams", key, {"team_id": S.TEAM_ID_LEN, "eng_team": S.TEXT_LEN,
                                                 "spa_team": S.TEXT_LEN}),
        checks.unique(teams, "teams", key),
    ])


def match_violations(matches: DataFrame, teams: DataFrame) -> DataFrame:
    key = ["forms_match_id"]
    return checks.union_all([
        checks.not_null(matches, "matches", key, MATCH_COLUMNS[:-1]),
        checks.max_length(matches, "matches", key, {
            "forms_match_id": S.MATCH_ID_LEN, "stage": S.TEXT_LEN, "home_team_id": S.TEAM_ID_LEN,
            "away_team_id": S.TEAM_ID_LEN, "result": S.RESULT_LEN}),
        checks.unique(matches, "matches", key),
        checks.unique(matches, "matches", ["api_match_id"]),
        checks.foreign_key(matches, "matches", key, "home_team_id", teams, "team_id"),
        checks.foreign_key(matches, "matches", key, "away_team_id", teams, "team_id"),
    ])


# DuckDB check of `feed_matches`: every distinct fetch flattened per element.
FEED_MATCHES_SQL = """
WITH fetches AS (SELECT DISTINCT ON (fetched_at) fetched_at, matches FROM feed_docs)
SELECT fetched_at, m.id AS api_match_id, TRY_CAST(m.utcDate AS TIMESTAMPTZ) AS date, m.status, m.stage,
       m.homeTeam.name AS home_team, m.awayTeam.name AS away_team,
       m.score.winner AS winner, m.score.duration AS duration
FROM fetches, unnest(matches) AS u(m)
"""

# DuckDB check of `latest_feed_matches`: the newest fetch flattened.
LATEST_FEED_MATCHES_SQL = """
WITH fetches AS (SELECT DISTINCT ON (fetched_at) fetched_at, matches FROM feed_docs
                 WHERE fetched_at = (SELECT max(fetched_at) FROM feed_docs))
SELECT m.id AS api_match_id, TRY_CAST(m.utcDate AS TIMESTAMPTZ) AS date, m.status, m.stage,
       m.homeTeam.name AS home_team, m.awayTeam.name AS away_team,
       m.score.winner AS winner, m.score.duration AS duration
FROM fetches, unnest(matches) AS u(m)
"""

# DuckDB statement of the stored matches: each fixture from its earliest matching fetch.
STORED_MATCHES_SQL = """
WITH fetches AS (SELECT DISTINCT ON (fetched_at) fetched_at, matches FROM feed_docs),
feed AS (SELECT fetched_at, m.id AS api_match_id, TRY_CAST(m.utcDate AS TIMESTAMPTZ) AS date, m.stage,
                m.homeTeam.name AS home_team, m.awayTeam.name AS away_team, m.score.winner AS winner
         FROM fetches, unnest(matches) AS u(m)),
matched AS (SELECT f.forms_match_id, f.stage, f.home_team, f.away_team, feed.fetched_at, feed.api_match_id,
                   feed.date, feed.winner
            FROM fixture_sheet f JOIN feed ON f.home_team = feed.home_team AND f.away_team = feed.away_team
                                         AND f.stage = feed.stage),
firsts AS (SELECT * FROM matched QUALIFY rank() OVER (PARTITION BY forms_match_id ORDER BY fetched_at) = 1),
stored AS (SELECT forms_match_id, firsts.stage, h.team_id AS home_team_id, a.team_id AS away_team_id,
                  api_match_id, date, winner AS result, fetched_at
           FROM firsts LEFT JOIN team_sheet h ON h.eng_team = firsts.home_team
                       LEFT JOIN team_sheet a ON a.eng_team = firsts.away_team)
"""

# DuckDB check of `load_matches`.
LOAD_MATCHES_SQL = STORED_MATCHES_SQL + """
SELECT forms_match_id, stage, home_team_id, away_team_id, api_match_id, date, result FROM stored
"""

# DuckDB check of `match_load_history`.
MATCH_LOAD_HISTORY_SQL = STORED_MATCHES_SQL + """
, numbered AS (SELECT fetched_at, CAST(row_number() OVER (ORDER BY fetched_at) AS INT) AS fetch_number
               FROM (SELECT DISTINCT fetched_at FROM feed_docs))
SELECT DISTINCT forms_match_id, stored.fetched_at AS loaded_at, fetch_number
FROM stored JOIN numbered USING (fetched_at)
"""

# DuckDB check of `load_counts`.
LOAD_COUNTS_SQL = STORED_MATCHES_SQL + """
SELECT f.fetched_at, CAST(len(f.matches) AS BIGINT) AS elements,
       (SELECT count(DISTINCT forms_match_id) FROM matched WHERE matched.fetched_at = f.fetched_at) AS matched,
       (SELECT count(DISTINCT forms_match_id) FROM stored WHERE stored.fetched_at = f.fetched_at) AS stored
FROM fetches f
"""

# DuckDB check of `unloaded_fixtures`.
UNLOADED_FIXTURES_SQL = STORED_MATCHES_SQL + """
SELECT forms_match_id, stage,
       CASE WHEN home_team = '-' OR away_team = '-' THEN 'placeholder' ELSE 'no_feed_match' END AS reason
FROM fixture_sheet WHERE forms_match_id NOT IN (SELECT forms_match_id FROM stored)
"""
