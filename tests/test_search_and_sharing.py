"""What searches lead to, the shareable log and published versions, against plain-Python versions."""

import hashlib
import hmac
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from helpwise.functions.terms import fold_text
from helpwise.plans import search, sharing, versions
from helpwise.plans.deflection import load_verdicts
from helpwise.sources import tables
from tests.compare import rows_of_spark
from tests.test_brute_force import parse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def timed(spark, folder):
    """(uid, time, type, eid) of each loaded line with a visitor and a valid time."""
    lines = {(r.src_file, r.line_no): r for r in tables.faq_events(spark, folder).collect()}
    return [(r.uid, parse(r.ts), r.type, r.eid) for r in lines.values() if r.uid is not None and parse(r.ts)]


def test_search_outcomes(spark, folder, timed):
    events = defaultdict(list)
    for uid, t, kind, _ in timed:
        if kind in ("f", "i"):
            events[uid].append((t, kind))
    want = defaultdict(Counter)
    for own in events.values():
        own.sort()
    for uid, t, kind, eid in timed:
        if kind == "s" and (term := fold_text(eid)):
            at = bisect_right(events[uid], (t, ""))
            near = at < len(events[uid]) and (events[uid][at][0] - t).total_seconds() <= 600
            want[term][events[uid][at][1] if near else "none"] += 1
    got = [tuple(r) for r in search.search_outcomes(spark, folder).collect()]
    assert sorted(got) == sorted((term, c.total(), c["f"], c["i"], c["none"]) for term, c in want.items())


def test_search_result_ranking(spark, folder, timed):
    searches = defaultdict(lambda: defaultdict(set))
    for uid, t, kind, eid in timed:
        if kind == "s" and (term := fold_text(eid)):
            searches[uid][t].add(term)
    times = {uid: sorted(own) for uid, own in searches.items()}
    sums = defaultdict(lambda: [0, 0])
    for r in load_verdicts(spark, folder).collect():
        at = bisect_right(times.get(r.uid, []), r.eventTime)
        if at and (r.eventTime - times[r.uid][at - 1]).total_seconds() <= 600:
            for term in searches[r.uid][times[r.uid][at - 1]]:
                sums[term, r.eid][0] += r.SDefCount
                sums[term, r.eid][1] += r.FDefCount
    offered = {r.eid for r in tables.faq_articles(spark, folder).where("retired_at is null").collect()}
    per = defaultdict(list)
    for (term, eid), (good, bad) in sums.items():
        if good and eid in offered:
            per[term].append((-good, bad, eid))
    want = [(term, k, eid, -good, bad) for term, own in per.items() for k, (good, bad, eid) in enumerate(sorted(own)[:10], 1)]
    assert sorted(tuple(r) for r in search.search_result_ranking(spark, folder).collect()) == sorted(want)


@pytest.mark.parametrize("secret", ["made up for the test", "a longer one, also made up for the test" * 3])
def test_shareable_event_log(spark, folder, timed, tmp_path, secret):
    searchers = defaultdict(set)
    for uid, _, kind, eid in timed:
        if kind == "s" and fold_text(eid):
            searchers[fold_text(eid)].add(uid)
    want = Counter()
    for uid, t, kind, eid in timed:
        item = None
        if kind in ("f", "i"):
            item = eid
        elif kind == "v" and eid is not None:
            item = eid.split("?")[0]
        elif kind == "s" and len(searchers.get(fold_text(eid), ())) >= 5:
            item = fold_text(eid)
        want[t, hmac.new(secret.encode(), uid.encode(), hashlib.sha256).hexdigest(), kind, item] += 1
    got = sharing.shareable_event_log(spark, folder, secret, f"{tmp_path}/log")
    assert Counter(tuple(r) for r in got.collect()) == want


def test_plan_does_not_show_the_secret(spark, capsys):
    rows = spark.createDataFrame([("u",)], "uid string")
    rows.select(sharing.pseudonym(spark, rows.uid, "madeup")).explain("extended")
    shown = capsys.readouterr().out.lower()
    assert "sha2" in shown and "madeup" not in shown
    assert bytes(b ^ 0x36 for b in b"madeup").hex() not in shown and bytes(b ^ 0x5C for b in b"madeup").hex() not in shown


def test_published_versions_stay(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    raw, files = tables.faq_events(spark, folder), tables.event_files(spark, folder)
    days = [r.d.isoformat() for r in files.selectExpr("to_date(arrived_at) d").distinct().orderBy("d").collect()]
    root = f"{tmp_path}/versions"
    versions.publish(raw, files.where(f"to_date(arrived_at) <= '{days[1]}'"), root)
    early = versions.published(spark, root)
    assert list(early) == days[:2]
    # a run that stopped before it published its version
    versions.read_version(spark, root).limit(1).write.parquet(f"{root}/{days[2]}-stopped/verdicts")
    assert versions.published(spark, root) == early
    first = versions.verdict_table_versions(spark, folder, root)
    there = versions.published(spark, root)
    assert list(there) == days and early.items() <= there.items()
    assert rows_of_spark(versions.verdict_table_versions(spark, folder, root)) == rows_of_spark(first)
    assert versions.published(spark, root) == there
    want = load_verdicts(spark, folder)
    assert rows_of_spark(versions.read_version(spark, root).select(want.columns)) == rows_of_spark(want)
    for day in days:
        sums = versions.read_version(spark, root, day, "rollup").selectExpr("sum(successful_deflections)", "sum(failed_deflections)").first()
        assert tuple(sums) == tuple(first.where(f"version = '{day}'").selectExpr("sum(successful)", "sum(failed)").first())
    with pytest.raises(LookupError):
        versions.read_version(spark, root, "1999-01-01")
