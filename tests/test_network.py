"""Jobs on accounts and terms of the feed, against plain Python on made-up statuses."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from verity.operators.bursts import bursting_days
from verity.operators.graphs import pass_on
from verity.plans import feed, network, requests, streams
from verity.sources.tables import STATUS_SCHEMA

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _tables(spark, scratch, rows) -> str:
    spark.createDataFrame(rows, STATUS_SCHEMA).repartition(3).write.parquet(f"{scratch}/status_stream.parquet")
    return scratch


def _status(i, account, text, hours, lang="en", reposted=None):
    created = START + dt.timedelta(hours=hours)
    return (i, account, "h", lang, text, reposted, created, created)


def test_coordinated_accounts(spark, scratch):
    rnd = random.Random(12)
    texts = [f"text {i}" for i in range(60)] + [None, " \t", "Text 1"]
    rows = [_status(i, rnd.randint(1, 70), rnd.choice(texts), rnd.choice([rnd.random() * 900, rnd.randint(0, 30) * 24])) for i in range(400)]
    rows += [_status(1000 + i, 200 + i % 9, "viral", i / 100) for i in range(300)] + [_status(2000 + i, 200 + i, "again", 5) for i in range(2)]
    rows += rows[:50]
    links = defaultdict(set)
    for a, b in itertools.combinations(set(rows), 2):
        if a[4] == b[4] and (a[4] or "").strip() and a[1] != b[1] and abs(a[6] - b[6]) <= dt.timedelta(days=1):
            links[frozenset((a[1], b[1]))].add(a[4])
    group = {account: account for pair in links for account in pair}
    for _ in group:
        for a, b in map(tuple, links):
            group[a] = group[b] = min(group[a], group[b])
    shared = defaultdict(set)
    for pair, common in links.items():
        shared[group[min(pair)]] |= common
    sizes = Counter(group.values())
    want = sorted((a, g, sizes[g], len(shared[g])) for a, g in group.items() if len(shared[g]) >= 2)
    got = network.coordinated_accounts(spark, _tables(spark, scratch, rows))
    assert sorted(map(tuple, got.collect())) == want and len({g for _, g, _, _ in want}) > 1


def test_alerted_accounts_with_their_groups(spark):
    rnd = random.Random(16)
    hours = lambda: START + dt.timedelta(hours=rnd.randint(0, 500))
    alerts = [(rnd.randint(0, 40), start := hours(), start + dt.timedelta(hours=1), 2, rnd.randint(3, 9)) for _ in range(60)]
    members = [(a, a // 8 * 8, 8, a // 8 + 2) for a in range(32)]
    own = defaultdict(list)
    for a in alerts:
        own[a[0]].append(a)
    want = set()
    for account, rows in own.items():
        group = (None,) * 5
        if account < 32:
            alerted = sum(a // 8 == account // 8 for a in own)
            group = (account // 8 * 8, 8, account // 8 + 2, alerted, alerted / 8)
        ends = min(r[1] for r in rows), max(r[2] for r in rows)
        want.add((account, len(rows), max(r[4] for r in rows), *ends, *group))
    got = network.with_groups(
        spark.createDataFrame(alerts, "account_id long, started_at timestamp, ended_at timestamp, triggers long, peak long"),
        spark.createDataFrame(members, "account_id long, group_id long, accounts long, texts long"),
    )
    utc = lambda t: t.astimezone(dt.timezone.utc)
    assert {(*r[:3], utc(r.first_at), utc(r.last_at), *r[5:]) for r in got.collect()} == want
    assert any(r[5] is None for r in want) and any(r[8] for r in want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_alerted_account_is_given(spark, data_dir, name):
    got = network.alerts_in_groups(spark, f"{data_dir}/{name}").collect()
    alerted = {r.account_id for r in streams.stream_account_alerts(spark, f"{data_dir}/{name}").collect()}
    groups = {r.account_id: r.group_id for r in network.coordinated_accounts(spark, f"{data_dir}/{name}").collect()}
    assert {r.account_id: r.group_id for r in got} == {a: groups.get(a) for a in alerted} and len(got) == len(alerted) > 0


def test_influence_solves_its_equations(spark, scratch):
    rnd = random.Random(13)
    rows = []
    for i in range(800):
        reposted = rnd.choice([None, rnd.randint(0, 900), rnd.randint(0, 5)])
        rows.append(_status(i, min(rnd.randint(0, 60), rnd.randint(0, 60)), "t", i / 10, reposted=reposted))
    rows += [_status(1000 + i, 100 + i % 2, "t", i, reposted=1000 + (i + 1) % 2) for i in range(2)] + rows[:40]
    author = {r[0]: r[1] for r in rows}
    accounts = sorted(set(author.values()))
    weights = np.zeros((len(accounts), len(accounts)))
    for i, account, *_, reposted, _, _ in set(rows):
        if reposted in author and author[reposted] != account:
            weights[accounts.index(account), accounts.index(author[reposted])] += 1
    passed = weights.sum(axis=1, keepdims=True)
    moves = np.where(passed > 0, weights / np.maximum(passed, 1), 1 / len(accounts))
    solved = np.linalg.solve(np.eye(len(accounts)) - 0.85 * moves.T, np.full(len(accounts), 0.15 / len(accounts)))
    got = {r.account_id: r for r in network.account_influence(spark, _tables(spark, scratch, rows)).collect()}
    assert sorted(got) == accounts
    for i, account in enumerate(accounts):
        assert got[account].influence == pytest.approx(solved[i], rel=1e-3)
        assert (got[account].reposts, got[account].reposters) == (weights[:, i].sum(), np.count_nonzero(weights[:, i]))


def test_influence_is_passed_on_without_the_driver(spark):
    shares = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.25), (2, 3, 0.5), (4, 1, 0.5)], "source long, node long, share double")
    got = pass_on(shares, spark.createDataFrame([(1, 4.0), (2, 2.0), (3, 1.0)], "node long, part double"))
    assert {tuple(r) for r in got.collect()} == {(2, 2.0), (3, 2.0)}
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


def _cheapest(found, totals):
    """All ways to name bursting days, the cheapest one with the fewest of them."""
    p, n = sum(found) / sum(totals), len(totals)

    def cost(days):
        value = math.log(n) * sum(b and not a for a, b in zip((0, *days), days))
        for r, d, burst in zip(found, totals, days):
            q = 2 * p if burst else p
            value -= r * math.log(q) + (d - r) * math.log(1 - q)
        return round(value, 7), sum(days)

    return min(itertools.product((0, 1), repeat=n), key=cost)


def test_bursts_are_the_cheapest_explanation():
    rnd = np.random.default_rng(14)
    totals = rnd.integers(5, 60, 9)
    found = rnd.binomial(totals, rnd.choice([0.05, 0.1, 0.5], (200, 9), p=[0.5, 0.3, 0.2]))
    found = found[(found.sum(axis=1) > 0) & (2 * found.sum(axis=1) < totals.sum())]
    bursting, _ = bursting_days(found, totals, 2.0)
    assert [tuple(b) for b in bursting.astype(int)] == [_cheapest(f, totals) for f in found]
    assert bursting.any(axis=1).sum() > 20


def test_term_bursts(spark, scratch):
    rnd = random.Random(15)
    rows = []
    for i in range(600):
        day = rnd.choice([0, 1, 2, 3, 5, 6, 7])  # none on day 4
        words = ["common"] * 2 + [w for w, days in (("flood", (2, 3)), ("vote", (5,)), ("rare", range(8))) if rnd.random() < (0.4 if day in days else 0.05)]
        rows.append(_status(i, 1, " ".join(words), day * 24 + rnd.random() * 24, rnd.choice(["en", "en", "en", "de", None])))
    rows += rows[:60]
    days = sorted({r[6].date() for r in rows if r[3] == "en"})
    english = [(r[6].date(), set(r[4].split())) for r in set(rows) if r[3] == "en"]
    totals = [sum(d == day for d, _ in english) for day in days]
    want = set()
    for term in ("flood", "vote", "rare"):
        found = [sum(d == day and term in words for d, words in english) for day in days]
        runs = itertools.groupby(zip(_cheapest(found, totals), days, found), key=lambda x: x[0])
        for burst, run in runs:
            run = list(run)
            if burst:
                want.add((term, run[0][1], run[-1][1], sum(r[2] for r in run)))
    got = feed.feed_term_bursts(spark, _tables(spark, scratch, rows)).collect()
    assert {tuple(r)[:4] for r in got} == want and {"flood", "vote"} <= {r.term for r in got}
    assert all(r.weight > math.log(len(days)) for r in got)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reviewed_requests(spark, data_dir, name, monkeypatch):
    base = f"{data_dir}/{name}"
    served = requests.routed_request_scoring(spark, base).collect()
    monkeypatch.setattr(requests, "routed_request_scoring", lambda *_: spark.createDataFrame(served))
    last = {}
    for r in sorted(spark.read.parquet(f"{base}/request_reviews.parquet").collect(), key=lambda r: (r.reviewed_at, r.review_id)):
        if (r.finding or "").strip().lower() in ("fake", "real"):
            last[r.request_id] = r.finding.strip().lower() == "fake"
    rows = defaultdict(list)
    for r in served:
        if r.variant and r.request_id in last:
            rows[r.variant].append((last[r.request_id], r.prediction == 1.0))
    want = {(v, len(x), sum(f for f, _ in x), sum(p for _, p in x), sum(f == p for f, p in x), sum(f == p for f, p in x) / len(x)) for v, x in rows.items()}
    assert set(map(tuple, requests.reviewed_request_accuracy(spark, base).collect())) == want != set()
