"""Picks after the deadline and lost knockout rows, against plain-Python versions over whole tables."""

from __future__ import annotations

import datetime as dt

import bruteforce as B
from poolcast import queries as q

FORM_ZONE = dt.timezone(dt.timedelta(hours=-6))


def _submitted(row) -> dt.datetime | None:
    try:
        return dt.datetime.strptime(row.submitted_at, "%d/%m/%Y %H:%M:%S").replace(tzinfo=FORM_ZONE)
    except (TypeError, ValueError):
        return None


def test_deadline_standings_void_late_picks_only(spark, sf_small):
    aliases, rows = B.alias_map(sf_small), B.sheet_rows(sf_small)
    source = {("", B.clean(r.nombre, aliases)) if tab == B.GROUP_TAB else (tab, r.nombre): r for (tab, _), r in rows.items()}
    tabs = {h.label: "" if h.tab == B.GROUP_TAB else h.tab for h in B.read(sf_small, "form_headers").itertuples()}
    totals: dict[str, list[int]] = {}
    for s in B.scored(sf_small, B.AS_OF):
        sent = _submitted(source[(tabs[s["forms_match_id"]], s["name"])])
        late = sent is not None and sent > s["date"]
        own = totals.setdefault(s["name"], [0, 0, 0])
        own[0] += 0 if late else s["points"]
        own[1] += late
        own[2] += s["points"] if late else 0
    want = {n: (1 + sum(o[0] > t[0] for o in totals.values()), *t) for n, t in totals.items()}
    got = {r.name: (r.posicion, r.points, r.late_picks, r.late_points) for r in q.deadline_standings(spark, sf_small).collect()}
    assert got == want and any(t[1] for t in totals.values())
    board = B.leaderboard(sf_small, B.AS_OF)
    assert all(points + late == board[n] for n, (_, points, _, late) in got.items())


def test_lost_rows_find_their_participants(spark, sf_small):
    aliases, rows = B.alias_map(sf_small), B.sheet_rows(sf_small)
    ids = {n: i for i, n in B.participants(sf_small)}
    refreshed, _ = B.refresh(sf_small, B.AS_OF)
    spa = {r.team_id: r.spa_team for r in B.read(sf_small, "team_sheet").itertuples()}
    outcome = {k: {"DRAW": "Empate", "HOME_TEAM": spa.get(m["home_team_id"]), "AWAY_TEAM": spa.get(m["away_team_id"])}.get(m["result"])
               for k, m in refreshed.items()}
    asked = [h for h in B.read(sf_small, "form_headers").itertuples() if h.label in refreshed]
    knockout = {k: r for k, r in rows.items() if k[0] != B.GROUP_TAB}
    lost = {k: B.clean(r.nombre, aliases) for k, r in knockout.items() if r.nombre not in ids and B.clean(r.nombre, aliases) in ids}
    want = {}
    for (tab, pos), name in lost.items():
        row = knockout[(tab, pos)]
        cells = [(row.picks[h.col_pos] if h.col_pos < len(row.picks) else None, outcome[h.label]) for h in asked if h.tab == tab]
        others = [k for k, r in knockout.items() if k[0] == tab and k[1] != pos and (r.nombre == name or lost.get(k) == name)]
        want[(tab, pos)] = (row.nombre, ids[name], name, sum(c is not None and c != "Pendiente" for c, _ in cells),
                            sum(c is not None and c == o for c, o in cells), bool(others))
    got = {(r.tab, r.row_pos): (r.nombre, r.participant_id, r.name, r.picks, r.points, r.conflict)
           for r in q.recover_knockout_rows(spark, sf_small).collect()}
    assert got == want and want
