"""Column expressions: name cleaning, payload parsing, outcomes and display."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import bruteforce as B
from poolcast.functions.names import clean_name
from poolcast.functions.outcomes import decode_outcome, match_label, pick_code
from poolcast.functions.timefmt import format_kickoff, parse_form_time
from poolcast.plans import results

# Made-up names exercising white space, case and letter-run boundaries.
EDGE_NAMES = [
    " zoe o'neil ", "ana-maría", "BETO", "\tÁLVARO x. pérez ", "　joel  p. lorrés　",
    "o'dell", "ǆemal", "mary-jane o'connor-smith", "", "   ", "élan1vital", "x\x1c", "Dani", "中abc", "abc中DEF",
]


def test_clean_name_matches_python_strip_title(spark):
    rows = spark.createDataFrame([(n,) for n in EDGE_NAMES], "n string")
    got = [r.c for r in rows.select(clean_name(F.col("n")).alias("c")).collect()]
    assert got == [B.title(n.strip()) for n in EDGE_NAMES]


def test_clean_name_matches_python_on_landed_names(spark, odd):
    rows = spark.read.parquet(f"{odd}/form_rows.parquet").select("nombre").distinct()
    pairs = rows.select("nombre", clean_name(F.col("nombre")).alias("c")).collect()
    bad = [(r.nombre, r.c) for r in pairs if r.nombre is not None and r.c != B.title(r.nombre.strip())]
    assert not bad, bad[:5]


def test_payload_parsing_and_reasons(spark):
    # Made-up result documents covering each kind of landed body.
    bodies = [
        (1, '{"status": "FINISHED", "score": {"winner": "HOME_TEAM", "duration": "REGULAR",'
            ' "fullTime": {"home": 2, "away": 1}}}'),
        (2, '{"status": "FINISHED", "score": {"winner": null, "duration": "PENALTY_SHOOTOUT",'
            ' "fullTime": {"home": 1, "away": 1}}}'),
        (3, '{"status": "FINISHED", "score": {"winner": "DRAW", "duration": "PENALTY_SHOOTOUT",'
            ' "fullTime": {"home": 4, "away": 5}}}'),
        (4, '{"status": "FINISHED", "score": {"winner": "AWAY_TEAM", "fullTime": {"home": 0, "away": 1}}}'),
        (5, '{"message": "You reached your request limit.", "errorCode": 429}'),
        (6, '{"status": "FINISHED", "score": {"winner": "HOME'),
        (7, None),
        (8, ""),
        (9, '{"status": 7, "score": {}}'),
        (10, '{"status": "IN_PLAY", "score": {"winner": "HOME_TEAM", "duration": "REGULAR"}}'),
    ]
    df = spark.createDataFrame([(s, 100, dt.datetime(2030, 6, 1), b) for s, b in bodies],
                               "seq bigint, api_match_id int, fetched_at timestamp, body string")
    parsed = {r.seq: r for r in results.document_results(results.parse_result_payloads(df)).collect()}
    assert [parsed[s].usable for s in range(1, 11)] == [True, True, True, True, False, False, False, False,
                                                        False, True]
    assert parsed[1].doc_result == "HOME_TEAM"
    assert parsed[2].doc_result is None          # level shoot-out score yields nothing
    assert parsed[3].doc_result == "AWAY_TEAM"   # full-time score decides after a shoot-out
    assert parsed[4].doc_result is None          # missing duration yields nothing
    assert parsed[10].doc_result is None         # not finished
    reasons = {r.seq: r.reason for r in results.quarantine_payloads(df).collect()}
    assert reasons == {5: "incomplete", 6: "unparsable", 7: "empty", 8: "empty", 9: "incomplete"}


def test_outcomes_codes_labels(spark):
    df = spark.createDataFrame(
        [("DRAW", "Norte", "Sur", "Empate"), ("HOME_TEAM", "Norte", "Sur", "Norte"),
         ("AWAY_TEAM", "Norte", None, "norte"), (None, "Norte", "Sur", "Sur")],
        "result string, h string, a string, pick string")
    rows = df.select(decode_outcome(F.col("result"), F.col("h"), F.col("a")).alias("o"),
                     pick_code(F.col("pick"), F.col("h"), F.col("a")).alias("c"),
                     match_label(F.col("h"), F.col("a")).alias("l")).collect()
    assert [r.o for r in rows] == ["Empate", "Norte", None, None]
    assert [r.c for r in rows] == ["E", "L", None, "V"]
    assert [r.l for r in rows] == ["Norte vs Sur", "Norte vs Sur", None, "Norte vs Sur"]


def test_kickoff_display_and_form_time(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 12, 2, 0), "16/07/2030 00:05:38"),
                                (dt.datetime(2026, 6, 28, 19, 0), "31/02/2030 00:00:00")],
                               "ts timestamp, s string")
    rows = df.select(format_kickoff(F.col("ts")).alias("f"), parse_form_time(F.col("s")).alias("u")).collect()
    assert rows[0].f == "2026-06-11  |  20:00"
    assert rows[1].f == "2026-06-28  |  13:00"
    assert rows[0].u == dt.datetime(2030, 7, 16, 6, 5, 38)
    assert rows[1].u is None
