"""Form audits against the raw rows, reports from stored tables, and replayed micro-batches."""

from __future__ import annotations

import pytest

import bruteforce as B
from poolcast import queries as q
from poolcast import settings as S
from poolcast.plans import forms, pipeline
from poolcast.session import fresh_folder
from poolcast.sources.raw import RawInputs
from poolcast.sources.store import TableStore

AS_OF = "2030-07-13T00:00:00Z"


@pytest.fixture(scope="module")
def loaded(spark, sf_small):
    raw, store = RawInputs(spark, sf_small), TableStore(spark, fresh_folder(spark, "stored"))
    pipeline.seed_teams(store, raw.team_sheet)
    pipeline.load_matches(store, raw.fixture_sheet, raw.feed_docs, raw.team_sheet)
    pipeline.load_predictions(store, raw.form_rows, raw.form_headers, raw.name_aliases)
    return raw, store


def test_form_cells_and_submissions(spark, sf_small):
    rows = B.sheet_rows(sf_small)
    want = {(tab, pos, h.col_pos): (h.label, r.picks[h.col_pos] if h.col_pos < len(r.picks) else None)
            for h in B.read(sf_small, "form_headers").itertuples() for (tab, pos), r in rows.items() if tab == h.tab}
    got = {(r.tab, r.row_pos, r.col_pos): (r.label, r.cell) for r in q.form_cells(spark, sf_small).collect()}
    assert got == want
    names: dict[str, list] = {}
    for r in rows.values():
        if r.email is not None:
            names.setdefault(r.email, []).append(r.nombre)
    got = {r.email: (r.sheet_rows, r.names) for r in q.email_submissions(spark, sf_small).collect()}
    assert got == {e: (len(n), len(set(n))) for e, n in names.items()}


def test_every_form_rule_reports_its_rows(spark):
    # Made-up form rows, each breaking one rule.
    long = "x" * (S.TEXT_LEN + 1)
    group = forms.DEFAULT.group_tab
    entries = [(None, "a"), (long, "a"), ("ana", "a"), ("ANA ", "a"), ("Eva", long)]
    rows = spark.createDataFrame([(group, i, None, None, name, [pick]) for i, (name, pick) in enumerate(entries)],
                                 "tab string, row_pos long, submitted_at string, email string, nombre string, picks array<string>")
    headers = spark.createDataFrame([(group, 0, "A1")], "tab string, col_pos int, label string")
    aliases = spark.createDataFrame([], "alias string, canonical string")
    matches = spark.createDataFrame([("A1",)], "forms_match_id string")
    got = {tuple(r) for r in forms.validate_forms(rows, headers, aliases, matches).collect()}
    assert got == {(forms.NULL_NAME, group, None, 1), (forms.LONG_NAME, group, long.title(), 1),
                   (forms.REPEATED_NAME, group, "Ana", 2), (forms.LONG_PICK, group, long, 1)}


def test_a_valid_load_breaks_no_table_rule(spark, sf_small):
    assert q.validate_base_tables(spark, sf_small).count() == 0


def test_refresh_counts_unusable_documents(spark, sf_small, loaded):
    raw, store = loaded
    done = pipeline.refresh_results(store, raw.result_payloads, AS_OF)
    docs = B.parse_payloads(sf_small).values()
    assert done.quarantined == sum(not d["usable"] and d["fetched_at"] <= B.AS_OF for d in docs) > 0
