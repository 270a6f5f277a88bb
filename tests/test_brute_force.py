"""Jobs without a SQL statement, checked against plain-Python versions on small tables."""

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from helpwise.functions.terms import fold_text
from helpwise.plans import absorption, maintenance, reports, search, sketches
from helpwise.plans.deflection import load_verdicts

TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def parse(ts):
    if ts is None or not TS.match(ts):
        return None
    try:
        return dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@pytest.fixture(scope="module")
def lines(sf0001):
    rows = pq.read_table(os.path.join(sf0001, "faq_events.parquet")).to_pylist()
    return rows


def clean_rows(lines, distinct_lines=False):
    seen, out = set(), []
    for r in lines:
        if distinct_lines:
            k = (r["src_file"], r["line_no"])
            if k in seen:
                continue
            seen.add(k)
        t = parse(r["ts"])
        if r["type"] in ("f", "i") and r["uid"] is not None and t is not None:
            out.append((r["uid"], t, r["type"], r["eid"]))
    return out


def by_user(events):
    per = defaultdict(list)
    for uid, t, typ, eid in events:
        per[uid].append((t, typ, (0, "") if eid is None else (1, eid), eid))
    for v in per.values():
        v.sort(key=lambda e: e[:3])
    return per


def test_ticket_read_paths(spark, sf0001, lines):
    per = by_user(set(clean_rows(lines)))
    want = Counter()
    for uid, ev in per.items():
        for i, (t, typ, _, eid) in enumerate(ev):
            if typ != "i" or i == 0:
                continue
            pt, ptyp, _, peid = ev[i - 1]
            if ptyp != "f" or (t - pt).total_seconds() > 600:
                continue
            j = i - 1
            while j > 0 and ev[j - 1][1] == "f" and (ev[j][0] - ev[j - 1][0]).total_seconds() <= 600:
                j -= 1
            want[(uid, eid, t, i - j, ev[j][3], ev[j][0], peid)] += 1
    got = Counter(tuple(r) for r in reports.ticket_read_paths(spark, sf0001).collect())
    assert got == want


def test_faq_ticket_absorption(spark, sf0001, lines):
    per = by_user(set(clean_rows(lines)))
    reads, tickets, moves = Counter(), Counter(), Counter()
    for ev in per.values():
        for i, (t, typ, _, eid) in enumerate(ev):
            if typ != "f":
                continue
            reads[eid] += 1
            if i + 1 < len(ev) and (ev[i + 1][0] - t).total_seconds() <= 600:
                if ev[i + 1][1] == "i":
                    tickets[eid] += 1
                else:
                    moves[(eid, ev[i + 1][3])] += 1
    ids = sorted(reads, key=lambda e: (e is None, e or ""))
    ix = {e: k for k, e in enumerate(ids)}
    m = np.zeros((len(ids), len(ids)))
    for (a, b), n in moves.items():
        m[ix[a], ix[b]] += n / reads[a]
    b = np.array([tickets[e] / reads[e] for e in ids])
    p = np.zeros(len(ids))
    for _ in range(2000):
        p = b + m @ p
    got = {r.eid: (r.reads, r.ticket_probability) for r in absorption.faq_ticket_absorption(spark, sf0001).collect()}
    assert set(got) == set(ids)
    for e in ids:
        assert got[e][0] == reads[e]
        assert math.isclose(got[e][1], p[ix[e]], rel_tol=1e-6, abs_tol=1e-12)


def search_terms(lines):
    seen, out = set(), []
    for r in lines:
        k = (r["src_file"], r["line_no"])
        if k in seen:
            continue
        seen.add(k)
        if r["type"] == "s":
            term = fold_text(r["eid"])
            if term:
                out.append((r["uid"], term))
    return out


def test_top_search_terms_and_heavy_hitters(spark, sf0001, lines):
    terms = search_terms(lines)
    counts = Counter(t for _, t in terms)
    users = defaultdict(set)
    for u, t in terms:
        if u is not None:
            users[t].add(u)
    ranked = sorted(counts, key=lambda t: (-counts[t], t.encode()))[:100]
    want = [(i + 1, t, counts[t], len(users[t])) for i, t in enumerate(ranked)]
    got = [tuple(r) for r in search.top_search_terms(spark, sf0001).orderBy("rank").collect()]
    assert got == want
    n = sum(counts.values())
    hh = {r.term: r.searches_estimate for r in search.search_term_heavy_hitters(spark, sf0001).collect()}
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert t in hh
        if c < 0.009 * n:
            assert t not in hh
    for t, est in hh.items():
        assert abs(est - counts[t]) <= 0.001 * n


def test_search_terms_before_ticket(spark, sf0001, lines):
    seen, searches, tickets = set(), defaultdict(list), set()
    for r in lines:
        k = (r["src_file"], r["line_no"])
        if k in seen:
            continue
        seen.add(k)
        t = parse(r["ts"])
        if r["uid"] is None or t is None:
            continue
        if r["type"] == "s":
            term = fold_text(r["eid"])
            if term:
                searches[r["uid"]].append((t, term))
        elif r["type"] == "i":
            tickets.add((r["uid"], t, r["eid"]))
    after = Counter()
    for uid, t, _ in tickets:
        terms = {term for (s, term) in searches[uid] if 0 <= (t - s).total_seconds() <= 600}
        for term in terms:
            after[term] += 1
    ranked = sorted(after, key=lambda x: (-after[x], x.encode()))[:50]
    want = [(i + 1, t, after[t]) for i, t in enumerate(ranked)]
    got = [tuple(r) for r in search.search_terms_before_ticket(spark, sf0001).orderBy("rank").collect()]
    assert got == want


def test_approximate_reports_within_bounds(spark, sf0001, lines):
    readers = defaultdict(set)
    for uid, t, typ, eid in clean_rows(lines):
        if typ == "f":
            readers[(t.date(), eid)].add(uid)
    got = {(r.day, r.eid): r.readers for r in sketches.approx_distinct_readers_per_faq(spark, sf0001).collect()}
    assert set(got) == set(readers)
    near = [abs(got[k] - len(s)) <= 0.05 * len(s) for k, s in readers.items()]
    assert sum(near) >= 0.99 * len(near)
    active = defaultdict(set)
    for r in lines:
        t = parse(r["ts"])
        if r["uid"] is not None and t is not None:
            active[t.date()].add(r["uid"])
    got = {r.day: r.users for r in sketches.approx_daily_active_users(spark, sf0001).collect()}
    assert set(got) == set(active)
    near = [abs(got[d] - len(s)) <= 0.02 * len(s) for d, s in active.items()]
    assert sum(near) >= 0.99 * len(near)


def near_rank(values, share, got):
    """Whether a value stands within a hundredth of all ranks from the one asked for."""
    values, k, slack = sorted(values), math.ceil(share * len(values)), math.ceil(0.01 * len(values))
    return got in values[max(0, k - 1 - slack): k + slack]


def test_session_duration_quantiles_are_near_ranks(spark, sf0001, lines):
    times = defaultdict(set)
    for r in lines:
        t = parse(r["ts"])
        if r["uid"] is not None and r["type"] is not None and t is not None:
            times[r["uid"]].add(t)
    durations = defaultdict(list)
    for own in times.values():
        own = sorted(own)
        start = own[0]
        for t, after in zip(own, [*own[1:], None]):
            if after is None or (after - t).total_seconds() > 1800:
                durations[start.date()].append(int((t - start).total_seconds()))
                start = after
    rows = {r.day: r for r in sketches.approx_session_duration_quantiles(spark, sf0001).collect()}
    assert {d: r.sessions for d, r in rows.items()} == {d: len(v) for d, v in durations.items()}
    assert all(near_rank(v, 0.5, rows[d].p50_seconds) and near_rank(v, 0.95, rows[d].p95_seconds) for d, v in durations.items())


def test_gap_quantiles_are_near_ranks(spark, sf0001):
    gaps = defaultdict(list)
    for r in reports.read_ticket_gaps(spark, sf0001).where("gap_seconds <= 600").collect():
        gaps[r.ticket_eid].append(r.gap_seconds)
    for r in sketches.approx_gap_quantiles(spark, sf0001).collect():
        g = gaps[r.issue_eid]
        assert r.pairs == len(g) and near_rank(g, 0.5, r.p50_seconds) and near_rank(g, 0.9, r.p90_seconds)


def test_restatement_replaces_one_day_only(spark, sf0001, tmp_path):
    path = str(tmp_path / "verdicts")
    all_verdicts = load_verdicts(spark, sf0001)
    days = sorted({r[0] for r in all_verdicts.selectExpr("to_date(eventTime)").distinct().collect()})
    day = days[1]
    first = maintenance.verdict_restatement(spark, sf0001, day=day, path=None)
    want = Counter(tuple(r) for r in all_verdicts.where(f"to_date(eventTime) = '{day}'").collect())
    assert Counter(tuple(r) for r in first.collect()) == want
    # a table missing that day's rows gets them back; the other days stay as written
    maintenance.build_verdict_table(maintenance.load_clean_events(spark, sf0001), path)
    before = Counter(tuple(r) for r in spark.read.parquet(path).where(f"day <> '{day}'").collect())
    for _ in range(2):
        again = maintenance.verdict_restatement(spark, sf0001, day=day, path=path)
        assert Counter(tuple(r) for r in again.collect()) == want
    after = Counter(tuple(r) for r in spark.read.parquet(path).where(f"day <> '{day}'").collect())
    assert after == before
