"""Declared schemas of the raw inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- raw inputs -----------------------------------------------------------

TEAM_SHEET = _struct(("team_id", S), ("eng_team", S), ("spa_team", S))

FIXTURE_SHEET = _struct(("forms_match_id", S), ("home_team", S), ("away_team", S), ("stage", S))

_FEED_TEAM = _struct(("id", I), ("name", S), ("tla", S))
FEED_MATCH = _struct(
    ("id", I),
    ("utcDate", S),
    ("status", S),
    ("stage", S),
    ("group", S),
    ("matchday", I),
    ("homeTeam", _FEED_TEAM),
    ("awayTeam", _FEED_TEAM),
    ("score", _struct(("winner", S), ("duration", S))),
    ("lastUpdated", S),
)
FEED_DOCS = _struct(("fetched_at", TS), ("competition", S), ("matches", T.ArrayType(FEED_MATCH)))

RESULT_PAYLOADS = _struct(("seq", L), ("api_match_id", I), ("fetched_at", TS), ("body", S))

FORM_HEADERS = _struct(("tab", S), ("col_pos", I), ("label", S))

FORM_ROWS = _struct(
    ("tab", S),
    ("row_pos", L),
    ("submitted_at", S),
    ("email", S),
    ("nombre", S),
    ("picks", T.ArrayType(S)),
)

NAME_ALIASES = _struct(("alias", S), ("canonical", S))

RAW = {
    "team_sheet": TEAM_SHEET,
    "fixture_sheet": FIXTURE_SHEET,
    "feed_docs": FEED_DOCS,
    "result_payloads": RESULT_PAYLOADS,
    "form_headers": FORM_HEADERS,
    "form_rows": FORM_ROWS,
    "name_aliases": NAME_ALIASES,
}

# ---- stored tables --------------------------------------------------------

TEAMS = TEAM_SHEET
PARTICIPANTS = _struct(("participant_id", I), ("name", S))
MATCHES = _struct(
    ("forms_match_id", S),
    ("stage", S),
    ("home_team_id", S),
    ("away_team_id", S),
    ("api_match_id", I),
    ("date", TS),
    ("result", S),
)
PREDICTIONS = _struct(("participant_id", I), ("forms_match_id", S), ("eng_pred", S), ("spa_pred", S))
# The reload stores a participant's predictions as one row, so that scoring moves participants and not single picks.
BALLOTS = T.StructType([T.StructField("participant_id", I), T.StructField("picks", T.ArrayType(T.StructType(PREDICTIONS.fields[1:])))])
SCORED = _struct(
    ("forms_match_id", S),
    ("participant_id", I),
    ("name", S),
    ("spa_home_team", S),
    ("spa_away_team", S),
    ("spa_pred", S),
    ("spa_outcome", S),
    ("points", I),
    ("date", TS),
)
LEADERBOARD = _struct(("name", S), ("total_points", L))
REFRESH_LOG = _struct(("as_of", TS), ("due", L), ("settled", L), ("documents", L), ("skipped", L))
PUBLISHED_STANDINGS = _struct(("as_of", TS), ("name", S), ("points", L), ("posicion", I))
ARRIVED_MATCHES = T.StructType([*MATCHES.fields, T.StructField("fetched_at", TS)])
ARRIVED_DOCUMENTS = _struct(("seq", L), ("api_match_id", I), ("fetched_at", TS), ("usable", T.BooleanType()), ("status", S),
                            ("duration", S), ("winner", S), ("ft_home", I), ("ft_away", I))
LEAD_TIMELINE = _struct(("forms_match_id", S), ("settled_at", TS), ("correct", L), ("top_points", L), ("leaders", L), ("leader", S))

# ---- published views ------------------------------------------------------

STANDINGS = _struct(("posicion", I), ("nombre", S), ("aciertos", L), ("numero", I))
STANDINGS_SUMMARY = _struct(("participantes", L), ("lider", S))
EXPLORER_ROWS = _struct(("fecha", S), ("nombre", S), ("id", S), ("partido", S), ("prediccion", S), ("resultado", S),
                        ("puntos", I), ("fase", S))
PICK_MATRIX = _struct(("participante", S), ("id", S), ("orden", I), ("prediccion", S), ("puntos", I),
                      ("acierto", T.BooleanType()))

STORED = {
    "teams": TEAMS,
    "matches": MATCHES,
    "participants": PARTICIPANTS,
    "predictions": PREDICTIONS,
    "scored": SCORED,
    "leaderboard": LEADERBOARD,
    "refresh_log": REFRESH_LOG,
    "published_standings": PUBLISHED_STANDINGS,
    "arrived_matches": ARRIVED_MATCHES,
    "arrived_documents": ARRIVED_DOCUMENTS,
    "lead_timeline": LEAD_TIMELINE,
    "standings": STANDINGS,
    "standings_summary": STANDINGS_SUMMARY,
    "explorer_rows": EXPLORER_ROWS,
    "pick_matrix_group": PICK_MATRIX,
    "pick_matrix_knockout": PICK_MATRIX,
}

# Tables whose files may hold one row per key with a list of the other columns.
LISTED = {"predictions": BALLOTS}

BASE_TABLES = ("teams", "matches", "participants", "predictions")

# Columns that readers look up by value. Their files carry bloom filters, so a lookup skips most row groups.
LOOKED_UP = {"scored": ("name",)}
