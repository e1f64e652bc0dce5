"""A slow, obvious single-process model of the pool, used only by the tests.

It follows the pool's rules step by step with plain Python loops over the
raw tables read with pandas, so the Spark plans can be checked against it.
"""

from __future__ import annotations

import itertools
import json
import os
from datetime import datetime, timedelta, timezone

import pandas as pd

GROUP_TAB = "Respuestas de formulario 1"
PENDING, DRAW_ES, DRAW_EN = "Pendiente", "Empate", "Draw"
FIX = {"Islas Berdanas": "Islas Verdanas"}


def read(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _ts(x):
    if x is None or (isinstance(x, float) and pd.isna(x)):
        return None
    t = pd.Timestamp(x)
    return (t.tz_convert("UTC") if t.tzinfo else t.tz_localize("UTC")).to_pydatetime()


def _iso(s):
    if s is None:
        return None
    try:
        return datetime.strptime(s, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    except (TypeError, ValueError):
        return None


def feed_fetches(root: str) -> list[tuple[datetime, list[dict]]]:
    seen = {}
    for r in read(root, "feed_docs").itertuples():
        seen.setdefault(_ts(r.fetched_at), [dict(m) for m in r.matches])
    return sorted(seen.items(), key=lambda kv: kv[0])


def load_matches(root: str) -> dict[str, dict]:
    teams = {r.eng_team: r.team_id for r in read(root, "team_sheet").itertuples()}
    fixtures = list(read(root, "fixture_sheet").itertuples())
    stored: dict[str, dict] = {}
    for fetched_at, elements in feed_fetches(root):
        for f in fixtures:
            if f.forms_match_id in stored:
                continue
            for m in elements:
                home = (m.get("homeTeam") or {}).get("name")
                away = (m.get("awayTeam") or {}).get("name")
                if home is not None and home == f.home_team and away == f.away_team and m.get("stage") == f.stage:
                    stored[f.forms_match_id] = dict(
                        forms_match_id=f.forms_match_id, stage=f.stage, home_team_id=teams.get(home),
                        away_team_id=teams.get(away), api_match_id=m["id"], date=_iso(m.get("utcDate")),
                        result=(m.get("score") or {}).get("winner"), loaded_at=fetched_at)
                    break
    return stored


def parse_payloads(root: str) -> dict[int, dict]:
    out = {}
    for r in read(root, "result_payloads").itertuples():
        if r.seq in out:
            continue
        doc = None
        try:
            doc = json.loads(r.body) if r.body else None
        except ValueError:
            doc = None
        usable = isinstance(doc, dict) and isinstance(doc.get("status"), str) and isinstance(doc.get("score"), dict)
        d = dict(seq=r.seq, api_match_id=r.api_match_id, fetched_at=_ts(r.fetched_at), usable=usable)
        if usable:
            score = doc["score"]
            ft = score.get("fullTime") if isinstance(score.get("fullTime"), dict) else {}
            d.update(status=doc["status"], duration=score.get("duration"), winner=score.get("winner"),
                     ft_home=ft.get("home"), ft_away=ft.get("away"))
        out[r.seq] = d
    return out


def document_result(d: dict):
    if not d["usable"] or d["status"] != "FINISHED":
        return None
    if d["duration"] == "PENALTY_SHOOTOUT":
        h, a = d["ft_home"], d["ft_away"]
        if h is None or a is None or h == a:
            return None
        return "HOME_TEAM" if h > a else "AWAY_TEAM"
    if d["duration"] is None:
        return None
    return d["winner"]


def refresh(root: str, as_of: datetime) -> tuple[dict[str, dict], dict[str, tuple]]:
    matches = {k: dict(v) for k, v in load_matches(root).items()}
    docs = parse_payloads(root)
    resolved = {}
    for fid, m in matches.items():
        if m["result"] is not None or m["date"] is None or m["date"] > as_of:
            continue
        best = None
        for d in docs.values():
            if d["api_match_id"] == m["api_match_id"] and d["fetched_at"] <= as_of:
                res = document_result(d)
                if res is not None and (best is None or d["seq"] < best[0]):
                    best = (d["seq"], res)
        if best:
            resolved[fid] = best
    for fid, (seq, res) in resolved.items():
        matches[fid]["result"] = res
    return matches, resolved


def title(text: str) -> str:
    """Upper-case the first letter of every run of letters, of any script, and lower-case the others."""
    runs = itertools.groupby(text, str.isalpha)
    words = ((letters, "".join(run)) for letters, run in runs)
    return "".join(run[:1].title() + run[1:].lower() if letters else run for letters, run in words)


def clean(nombre: str, aliases: dict[str, str]) -> str:
    t = title(nombre.strip())
    return aliases.get(t, t)


def alias_map(root: str) -> dict[str, str]:
    out = {}
    for r in read(root, "name_aliases").itertuples():
        out.setdefault(r.alias, r.canonical)
    return out


def sheet_rows(root: str) -> dict[tuple[str, int], object]:
    out = {}
    for r in read(root, "form_rows").itertuples():
        out.setdefault((r.tab, r.row_pos), r)
    return out


def participants(root: str) -> list[tuple[int, str]]:
    aliases = alias_map(root)
    first = {}
    for (tab, pos), r in sheet_rows(root).items():
        if tab == GROUP_TAB:
            n = clean(r.nombre, aliases)
            first[n] = min(first.get(n, pos), pos)
    return [(i, n) for i, (n, _) in enumerate(sorted(first.items(), key=lambda kv: kv[1]))]


def predictions(root: str, stored_ids: set[str]) -> list[dict]:
    aliases = alias_map(root)
    rows = sheet_rows(root)
    teams = {}
    for r in read(root, "team_sheet").itertuples():
        teams.setdefault(r.spa_team, r.eng_team)
    headers = [r for r in read(root, "form_headers").itertuples() if r.label in stored_ids]
    group_row = {}
    ko_row = {}
    for (tab, pos), r in rows.items():
        if tab == GROUP_TAB:
            group_row[clean(r.nombre, aliases)] = r
        else:
            ko_row[(tab, r.nombre)] = r
    out = []
    for pid, name in participants(root):
        for h in headers:
            r = group_row.get(name) if h.tab == GROUP_TAB else ko_row.get((h.tab, name))
            pick = None
            if r is not None and h.col_pos < len(r.picks):
                pick = r.picks[h.col_pos]
            if h.tab == GROUP_TAB and pick in FIX:
                pick = FIX[pick]
            eng = teams.get(pick) if pick is not None else None
            if eng is None:
                eng = DRAW_EN if pick == DRAW_ES else PENDING
            out.append(dict(participant_id=pid, name=name, forms_match_id=h.label, eng_pred=eng,
                            spa_pred=PENDING if pick is None else pick))
    return out


def scored(root: str, as_of: datetime) -> list[dict]:
    matches, _ = refresh(root, as_of)
    spa = {r.team_id: r.spa_team for r in read(root, "team_sheet").itertuples()}
    out = []
    for p in predictions(root, set(matches)):
        if p["spa_pred"] == PENDING:
            continue
        m = matches[p["forms_match_id"]]
        home, away = spa.get(m["home_team_id"]), spa.get(m["away_team_id"])
        outcome = {"DRAW": DRAW_ES, "HOME_TEAM": home, "AWAY_TEAM": away}.get(m["result"])
        out.append(dict(forms_match_id=p["forms_match_id"], participant_id=p["participant_id"], name=p["name"],
                        spa_home_team=home, spa_away_team=away, spa_pred=p["spa_pred"], spa_outcome=outcome,
                        points=int(outcome is not None and p["spa_pred"] == outcome), date=m["date"]))
    return out


def leaderboard(root: str, as_of: datetime) -> dict[str, int]:
    totals: dict[str, int] = {}
    for s in scored(root, as_of):
        totals[s["name"]] = totals.get(s["name"], 0) + s["points"]
    return totals


def standings(totals: dict[str, int]) -> list[tuple[int, str, int, int]]:
    ordered = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    out = []
    for i, (name, pts) in enumerate(ordered, start=1):
        out.append((1 + sum(1 for v in totals.values() if v > pts), name, pts, i))
    return out


def explorer_fecha(ts: datetime) -> str:
    local = pd.Timestamp(ts).tz_convert("America/Mexico_City")
    return local.strftime("%Y-%m-%d  |  %H:%M")


AS_OF = datetime(2030, 7, 13, tzinfo=timezone.utc)
ONE_MINUTE = timedelta(minutes=1)


def local_day(ts: datetime):
    return pd.Timestamp(ts).tz_convert("America/Mexico_City").date()


def explorer_rows(scored_rows: list[dict]) -> dict[tuple[str, str], tuple]:
    out = {}
    by_name: dict[str, list[dict]] = {}
    for s in scored_rows:
        by_name.setdefault(s["name"], []).append(s)
    for name, rows in by_name.items():
        for i, s in enumerate(sorted(rows, key=lambda s: (s["date"], s["forms_match_id"])), start=1):
            partido = None if s["spa_home_team"] is None or s["spa_away_team"] is None else \
                f'{s["spa_home_team"]} vs {s["spa_away_team"]}'
            out[(name, s["forms_match_id"])] = (explorer_fecha(s["date"]), partido, s["spa_pred"], s["spa_outcome"],
                                                s["points"], "Grupos" if i <= 72 else "Partidos de Eliminación")
    return out


def standings_by_matchday(scored_rows: list[dict], refreshed: dict[str, dict]) -> dict[tuple[str, object], tuple]:
    days = sorted({local_day(m["date"]) for m in refreshed.values() if m["result"] is not None})
    names = {s["name"] for s in scored_rows}
    out = {}
    for d in days:
        pts = {n: 0 for n in names}
        for s in scored_rows:
            if local_day(s["date"]) <= d:
                pts[s["name"]] += s["points"]
        for n, p in pts.items():
            out[(n, d)] = (p, 1 + sum(1 for v in pts.values() if v > p))
    return out


def max_possible(scored_rows: list[dict]) -> dict[str, tuple]:
    out: dict[str, list[int]] = {}
    for s in scored_rows:
        cur = out.setdefault(s["name"], [0, 0])
        cur[0] += s["points"]
        if s["spa_outcome"] is None and s["spa_pred"] in (s["spa_home_team"], s["spa_away_team"], DRAW_ES):
            cur[1] += 1
    return {n: (c, o, c + o) for n, (c, o) in out.items()}
