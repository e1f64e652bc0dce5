"""Property tests: name cleaning, global numbering and the result rule on generated inputs."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

import bruteforce as B
from poolcast.functions.names import clean_name
from poolcast.operators.ordering import number_rows
from poolcast.plans import results

# Letters with and without case, marks, punctuation that splits words, and many kinds of space.
NAME_CHARS = st.sampled_from(list("aZéÑßǆøÅ-'. \t") + [" ", "　", " ", "\x1c", "1", "中"])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=NAME_CHARS, max_size=16), min_size=1, max_size=40))
def test_clean_name_equals_python_strip_title(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.c for r in df.select(clean_name(F.col("n")).alias("c")).collect()]
    assert got == [B.title(n.strip()) for n in names]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=0, max_size=200), st.integers(1, 9))
def test_number_rows_equals_a_global_row_number(spark, points, slices):
    rows = [(f"p{i:04d}", p) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "name string, pts int")
    got = number_rows(df, [F.col("pts").desc(), F.col("name")], "n", slices=slices)
    want = df.withColumn("n", F.row_number().over(Window.orderBy(F.desc("pts"), "name")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _body(draw_status, duration, winner, home, away, drop_duration, truncate):
    score = {"winner": winner, "fullTime": {"home": home, "away": away}}
    if not drop_duration:
        score["duration"] = duration
    text = json.dumps({"id": 1, "status": draw_status, "score": score})
    return text[:truncate] if truncate else text


DOCS = st.lists(st.tuples(
    st.sampled_from(["FINISHED", "IN_PLAY", "POSTPONED"]),
    st.sampled_from(["REGULAR", "EXTRA_TIME", "PENALTY_SHOOTOUT", None]),
    st.sampled_from(["HOME_TEAM", "AWAY_TEAM", "DRAW", None]),
    st.one_of(st.none(), st.integers(0, 6)), st.one_of(st.none(), st.integers(0, 6)),
    st.booleans(), st.one_of(st.none(), st.integers(1, 60))), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(DOCS)
def test_document_results_follow_the_rule(spark, docs):
    # Made-up result documents, some deliberately truncated.
    rows = [(i, 7, dt.datetime(2030, 6, 1), _body(*d)) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "seq bigint, api_match_id int, fetched_at timestamp, body string")
    got = {r.seq: (r.usable, r.doc_result)
           for r in results.document_results(results.parse_result_payloads(df)).collect()}
    want = {}
    for seq, _, _, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        usable = isinstance(doc, dict) and isinstance(doc.get("status"), str) and isinstance(doc.get("score"), dict)
        parsed = dict(usable=usable)
        if usable:
            score = doc["score"]
            full = score.get("fullTime") or {}
            parsed.update(status=doc["status"], duration=score.get("duration"), winner=score.get("winner"),
                          ft_home=full.get("home"), ft_away=full.get("away"))
        want[seq] = (usable, B.document_result(parsed))
    assert got == want
