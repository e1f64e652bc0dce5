"""Past standings, the lead log, answer fates and alias suggestions, against plain-Python versions over whole tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

import bruteforce as B
import pandas as pd
from poolcast import queries as q

FORM_ZONE = dt.timezone(dt.timedelta(hours=-6))
FIRST = dt.datetime(2030, 6, 14, tzinfo=dt.timezone.utc)


def _sent(text) -> dt.datetime | None:
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y %H:%M:%S").replace(tzinfo=FORM_ZONE)
    except (TypeError, ValueError):
        return None


def _landed_by(root: str, as_of: dt.datetime, folder: str) -> str:
    """A copy of the tables with only what had landed by `as_of`."""
    os.makedirs(folder)
    for name in ("team_sheet", "fixture_sheet", "form_headers", "name_aliases"):
        shutil.copy(os.path.join(root, f"{name}.parquet"), folder)
    for name in ("feed_docs", "result_payloads"):
        rows = B.read(root, name)
        rows[[B._ts(t) <= as_of for t in rows.fetched_at]].to_parquet(os.path.join(folder, f"{name}.parquet"))
    rows = B.read(root, "form_rows")
    keep = [(_sent(t) or FIRST) <= as_of for t in rows.submitted_at]
    rows[keep].to_parquet(os.path.join(folder, "form_rows.parquet"))
    return folder


def _timeline(root: str) -> dict[str, tuple]:
    docs = B.parse_payloads(root)
    _, resolved = B.refresh(root, B.AS_OF)
    right: dict[str, list[str]] = {}
    totals: Counter = Counter()
    for s in B.scored(root, B.AS_OF):
        totals[s["name"]] += s["points"] if s["forms_match_id"] not in resolved else 0
        if s["points"]:
            right.setdefault(s["forms_match_id"], []).append(s["name"])
    want = {}
    for match, (seq, _) in sorted(resolved.items(), key=lambda kv: (docs[kv[1][0]]["fetched_at"], kv[1][0])):
        totals.update(right.get(match, []))
        top = max(totals.values())
        leaders = sorted(n for n, t in totals.items() if t == top)
        want[match] = (docs[seq]["fetched_at"].timestamp(), len(right.get(match, [])), top, len(leaders), leaders[0])
    return want


def _log(timeline) -> dict[str, tuple]:
    return {r[0]: tuple(r[1:]) for r in timeline.selectExpr(
        "forms_match_id", "unix_micros(settled_at) / 1e6", "correct", "top_points", "leaders", "leader").collect()}


def test_every_answer_has_one_fate(spark, sf_small):
    names = {n for _, n in B.participants(sf_small)}
    outcome = {(s["name"], s["forms_match_id"]): s for s in B.scored(sf_small, B.AS_OF)}
    stored = set(B.load_matches(sf_small))
    alias, spanish = B.alias_map(sf_small), set(B.read(sf_small, "team_sheet").spa_team)
    headers = list(B.read(sf_small, "form_headers").drop_duplicates().itertuples())
    want: Counter = Counter()
    for (tab, _), row in B.sheet_rows(sf_small).items():
        name = B.clean(row.nombre, alias) if tab == B.GROUP_TAB else row.nombre
        for h in headers:
            cell = row.picks[h.col_pos] if h.tab == tab and h.col_pos < len(row.picks) else None
            if cell is None:
                continue
            s = outcome.get((name, h.label))
            if h.label not in stored:
                fate = "unregistered"
            elif name not in names:
                fate = "lost_name"
            elif s is None:
                fate = "pending"
            elif s["spa_pred"] == "":
                fate = "blank"
            elif s["spa_pred"] not in spanish | {B.DRAW_ES}:
                fate = "unknown"
            elif s["spa_pred"] in spanish and s["spa_pred"] not in (s["spa_home_team"], s["spa_away_team"]):
                fate = "off_fixture"
            elif s["spa_outcome"] is None:
                fate = "open"
            else:
                fate = "right" if s["points"] else "wrong"
            want[(tab, fate)] += 1
    got = {(r.tab, r.fate): r.answers for r in q.answer_fates(spark, sf_small).collect()}
    assert got == dict(want)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]
