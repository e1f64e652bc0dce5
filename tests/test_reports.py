"""Report and audit jobs against the brute-force model of the pool."""

from __future__ import annotations

import datetime as dt

import pytest

import bruteforce as B
from poolcast import queries as q


def utc(v):
    return v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) and v.tzinfo is None else v


@pytest.fixture(scope="module")
def world(sf_small):
    sf = sf_small
    refreshed, resolved = B.refresh(sf, B.AS_OF)
    loaded = B.load_matches(sf)
    return dict(sf=sf, refreshed=refreshed, resolved=resolved, loaded=loaded, scored=B.scored(sf, B.AS_OF),
                preds=B.predictions(sf, set(loaded)), parts=B.participants(sf), rows=B.sheet_rows(sf),
                aliases=B.alias_map(sf))


def _unpack(world):
    return (world["sf"], world["refreshed"], world["resolved"], world["loaded"], world["scored"], world["preds"],
            world["parts"], world["rows"], world["aliases"])


def check(name, got, want):
    assert got == want, (name, [(k, got.get(k), want.get(k)) for k in sorted(set(got) | set(want), key=str)
                                if got.get(k) != want.get(k)][:3])


def test_reports_and_pick_audits(spark, world):
    sf, refreshed, resolved, loaded, scored, preds, parts, rows, aliases = _unpack(world)
    # explorer
    got = {(r.nombre, r.id): (r.fecha, r.partido, r.prediccion, r.resultado, r.puntos, r.fase) for r in q.explorer_rows(spark, sf).collect()}
    check('explorer_rows', got, B.explorer_rows(scored))
    got = {(r.name, r.matchday): (r.points, r.posicion) for r in q.standings_by_matchday(spark, sf).collect()}
    check('standings_by_matchday', got, B.standings_by_matchday(scored, refreshed))
    got = {r.name: (r.current, r.open_picks, r.max_points) for r in q.max_possible_points(spark, sf).collect()}
    check('max_possible_points', got, B.max_possible(scored))
    # pending
    want = {}
    for p in preds:
        c = want.setdefault(p['participant_id'], [0, 0]); c[0 if p['spa_pred'] == 'Pendiente' else 1] += 1
    names = dict(parts)
    want = {pid: (names[pid], a, b) for pid, (a, b) in want.items()}
    got = {r.participant_id: (r.name, r.pending, r.submitted) for r in q.pending_picks(spark, sf).collect()}
    check('pending_picks', got, want)
    teams = {r.spa_team for r in B.read(sf, 'team_sheet').itertuples()}
    want = {(p['participant_id'], p['forms_match_id']): p['spa_pred'] for p in preds if p['spa_pred'] not in ('Pendiente', 'Empate') and p['spa_pred'] not in teams}
    got = {(r.participant_id, r.forms_match_id): r.spa_pred for r in q.unknown_picks(spark, sf).collect()}
    check('unknown_picks', got, want)
    spa = {r.team_id: r.spa_team for r in B.read(sf, 'team_sheet').itertuples()}
    want = {}
    for p in preds:
        m = loaded[p['forms_match_id']]
        if p['spa_pred'] in teams and p['spa_pred'] not in (spa.get(m['home_team_id']), spa.get(m['away_team_id'])):
            want[(p['participant_id'], p['forms_match_id'])] = p['spa_pred']
    got = {(r.participant_id, r.forms_match_id): r.spa_pred for r in q.off_fixture_picks(spark, sf).collect()}
    check('off_fixture_picks', got, want)
    want = {}
    for p in preds:
        m = loaded[p['forms_match_id']]; h, a = spa.get(m['home_team_id']), spa.get(m['away_team_id'])
        c = want.setdefault(p['forms_match_id'], [0]*5); s = p['spa_pred']
        c[4 if s == 'Pendiente' else 0 if s == h else 1 if s == a else 2 if s == 'Empate' else 3] += 1
    want = {k: tuple(v) for k, v in want.items()}
    got = {r.forms_match_id: (r.home, r.away, r.draw, r.other, r.pending) for r in q.pick_distribution(spark, sf).collect()}
    check('pick_distribution', got, want)
    want = {}
    for s in scored:
        if s['spa_outcome'] is not None:
            c = want.setdefault(s['forms_match_id'], [0, 0]); c[0] += 1; c[1] += s['points']
    want = {k: (a, b, b / a) for k, (a, b) in want.items()}
    got = {r.forms_match_id: (r.picks, r.correct, r.rate) for r in q.match_hit_rate(spark, sf).collect()}
    check('match_hit_rate', got, want)
    want = {}
    for s in scored:
        c = want.setdefault((s['name'], loaded[s['forms_match_id']]['stage']), [0, 0]); c[0] += 1; c[1] += s['points']
    got = {(r.name, r.stage): [r.picks, r.points] for r in q.points_by_stage(spark, sf).collect()}
    check('points_by_stage', got, want)
    want = {}
    for r in B.read(sf, 'team_sheet').itertuples():
        picks = [s for s in scored if s['spa_pred'] == r.spa_team]
        want[r.team_id] = (r.spa_team, len(picks), sum(s['points'] for s in picks))
    got = {r.team_id: (r.spa_team, r.picks, r.correct) for r in q.team_pick_popularity(spark, sf).collect()}
    check('team_pick_popularity', got, want)
    docs = B.parse_payloads(sf)
    want = {fid: (utc(loaded[fid]['date']), docs[seq]['fetched_at'], int((docs[seq]['fetched_at'] - loaded[fid]['date']).total_seconds() // 60)) for fid, (seq, res) in resolved.items()}
    got = {r.forms_match_id: (utc(r.date), utc(r.decided_at), r.lag_minutes) for r in q.settlement_lag(spark, sf).collect()}
    check('settlement_lag', got, want)
    want = {}
    for fid, m in refreshed.items():
        if m['result'] is None and m['date'] <= B.AS_OF:
            want[fid] = len({d['seq'] for d in docs.values() if d['api_match_id'] == m['api_match_id'] and d['fetched_at'] <= B.AS_OF})
    got = {r.forms_match_id: r.documents for r in q.overdue_matches(spark, sf).collect()}
    check('overdue_matches', got, want)
    want = {}
    byapi = {m['api_match_id']: (fid, m) for fid, m in refreshed.items()}
    for d in docs.values():
        res = B.document_result(d)
        if res is not None and d['api_match_id'] in byapi:
            fid, m = byapi[d['api_match_id']]
            if m['result'] is not None and m['result'] != res:
                want[d['seq']] = (fid, m['result'], res)
    got = {r.seq: (r.forms_match_id, r.stored_result, r.document_result) for r in q.result_conflicts(spark, sf).collect()}
    check('result_conflicts', got, want)


def test_form_feed_and_rank_audits(spark, world):
    sf, refreshed, resolved, loaded, scored, preds, parts, rows, aliases = _unpack(world)
    pnames = {n for _, n in parts}
    # name_cleaning
    want = {}
    for (tab, pos), r in rows.items():
        if tab == B.GROUP_TAB:
            t = r.nombre.strip().title()
            want[pos] = (r.nombre, aliases.get(t, t), t in aliases)
    got = {r.row_pos: (r.nombre, r.name, r.aliased) for r in q.name_cleaning(spark, sf).collect()}
    check('name_cleaning', got, want)
    # alias_usage
    titles = {}
    for (tab, pos), r in rows.items():
        if tab == B.GROUP_TAB:
            titles.setdefault(r.nombre.strip().title(), set()).add(pos)
    want = {a: (c, len(titles.get(a, ()))) for a, c in aliases.items()}
    got = {r.alias: (r.canonical, r.hits) for r in q.alias_usage(spark, sf).collect()}
    check('alias_usage', got, want)
    # lost knockout rows
    want = {(tab, pos): r.nombre for (tab, pos), r in rows.items() if tab != B.GROUP_TAB and r.nombre not in pnames}
    got = {(r.tab, r.row_pos): r.nombre for r in q.lost_knockout_rows(spark, sf).collect()}
    check('lost_knockout_rows', got, want)
    # late_form_rows
    headers = B.read(sf, 'form_headers')
    deadline = {}
    for h in headers.itertuples():
        if h.label in loaded:
            d = loaded[h.label]['date']
            deadline[h.tab] = min(deadline.get(h.tab, d), d)
    want = {}
    for (tab, pos), r in rows.items():
        try:
            u = dt.datetime.strptime(r.submitted_at, '%d/%m/%Y %H:%M:%S').replace(tzinfo=dt.timezone(dt.timedelta(hours=-6))).astimezone(dt.timezone.utc)
        except ValueError:
            continue
        if tab in deadline and u > deadline[tab]:
            want[(tab, pos)] = (r.nombre, u, deadline[tab])
    got = {(r.tab, r.row_pos): (r.nombre, utc(r.submitted_utc), utc(r.deadline)) for r in q.late_form_rows(spark, sf).collect()}
    check('late_form_rows', got, want)
    # unloaded fixtures, unregistered columns
    want = {}
    for f in B.read(sf, 'fixture_sheet').itertuples():
        if f.forms_match_id not in loaded:
            want[f.forms_match_id] = (f.stage, 'placeholder' if '-' in (f.home_team, f.away_team) else 'no_feed_match')
    got = {r.forms_match_id: (r.stage, r.reason) for r in q.unloaded_fixtures(spark, sf).collect()}
    check('unloaded_fixtures', got, want)
    want = {(h.tab, h.col_pos): h.label for h in headers.itertuples() if h.label not in loaded}
    got = {(r.tab, r.col_pos): r.label for r in q.unregistered_columns(spark, sf).collect()}
    check('unregistered_columns', got, want)
    # latest feed based
    fetches = B.feed_fetches(sf)
    latest = {m['id']: m for m in fetches[-1][1]}
    want = {}
    for fid, m in loaded.items():
        lm = latest.get(m['api_match_id'])
        fd = B._iso(lm.get('utcDate')) if lm else None
        if fd is not None and fd != m['date']:
            want[fid] = (m['date'], fd)
    got = {r.forms_match_id: (utc(r.stored_date), utc(r.feed_date)) for r in q.feed_kickoff_changes(spark, sf).collect()}
    check('feed_kickoff_changes', got, want)
    want = {}
    for fid, m in refreshed.items():
        lm = latest.get(m['api_match_id'])
        fw = (lm.get('score') or {}).get('winner') if lm else None
        if fw != m['result']:
            want[fid] = (m['result'], fw)
    got = {r.forms_match_id: (r.stored_result, r.feed_winner) for r in q.feed_result_mismatches(spark, sf).collect()}
    check('feed_result_mismatches', got, want)
    # load counts
    want = {}
    fixtures = list(B.read(sf, 'fixture_sheet').itertuples())
    for fa, els in fetches:
        matched = set()
        for f in fixtures:
            for m in els:
                if (m.get('homeTeam') or {}).get('name') == f.home_team and f.home_team is not None and (m.get('awayTeam') or {}).get('name') == f.away_team and m.get('stage') == f.stage:
                    matched.add(f.forms_match_id)
        want[fa] = (len(els), len(matched), sum(1 for v in loaded.values() if v['loaded_at'] == fa))
    got = {utc(r.fetched_at): (r.elements, r.matched, r.stored) for r in q.load_counts(spark, sf).collect()}
    check('load_counts', got, want)
    # match outcomes
    spa = {r.team_id: r.spa_team for r in B.read(sf, 'team_sheet').itertuples()}
    want = {}
    for fid, m in refreshed.items():
        h, a = spa.get(m['home_team_id']), spa.get(m['away_team_id'])
        want[fid] = (h, a, m['date'], {'DRAW': 'Empate', 'HOME_TEAM': h, 'AWAY_TEAM': a}.get(m['result']))
    got = {r.forms_match_id: (r.spa_home_team, r.spa_away_team, utc(r.date), r.spa_outcome) for r in q.match_outcomes(spark, sf).collect()}
    check('match_outcomes', got, want)
    # rank movement
    sbm = B.standings_by_matchday(scored, refreshed)
    days = sorted({d for _, d in sbm})
    want = {}
    for n in {s['name'] for s in scored}:
        now = sbm[(n, days[-1])][1]; before = sbm[(n, days[-2])][1] if len(days) > 1 else None
        want[n] = (before, now, None if before is None else before - now)
    got = {r.name: (r.rank_before, r.rank_now, r.change) for r in q.rank_movement(spark, sf).collect()}
    check('rank_movement', got, want)
    # match order
    order = {}
    for s in sorted(scored, key=lambda s: (s['date'], s['forms_match_id'])):
        order.setdefault(s['forms_match_id'], (s['date'], len(order) + 1))
    got = {r.forms_match_id: (utc(r.date), r.orden) for r in q.match_order(spark, sf).collect()}
    check('match_order', got, order)
    # percentiles within tolerance
    board = B.leaderboard(sf, B.AS_OF); vals = sorted(board.values()); N = len(vals)
    for r in q.points_percentiles(spark, sf).collect():
        at_most = sum(v <= r.points for v in vals) / N; below = sum(v < r.points for v in vals) / N
        assert r.points in vals and below - 0.01 <= r.p <= at_most + 0.01
    emails = {r.email for r in B.read(sf, 'form_rows').itertuples() if r.email is not None}
    assert abs(q.approx_distinct_respondents(spark, sf).first()[0] - len(emails)) <= 0.02 * len(emails)
