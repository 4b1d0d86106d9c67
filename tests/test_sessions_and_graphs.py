"""Sessions, neighbour pairs, components and product rank against
brute-force versions on rows built here, including a hot address whose
events cross day boundaries and same-second ties."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from cartstar.operators.sessions import gap_sessions, with_previous
from cartstar.plans import graph, sessions
from cartstar.sources import schemas

GAP = 1800


def make_events(seed=7, n=600):
    """Made-up browsing rows: one hot address with most of the rows spread
    over three days, a few quiet ones, ties and rows near midnight."""
    rng = random.Random(seed)
    rows = []
    base = 1_577_836_800  # 2020-01-01 00:00:00 UTC
    for i in range(n):
        ip = "10.255.255.254" if rng.random() < 0.6 else f"10.0.0.{rng.randint(1, 6)}"
        ts = base + rng.choice([rng.randint(0, 3 * 86400), 86400 - rng.randint(0, 3000), 86400 + rng.randint(0, 3000)])
        pid = rng.choice([None, 1, 2, 3, 4, 5, 6])
        coll = rng.choice(["view_product", "add_to_cart", "checkout_success", "search"])
        cart = [(rng.randint(1, 6), "1.00", 1, "$", [])] if coll == "checkout_success" else None
        rows.append((f"e{i:05d}", ts, ip, coll, pid, None, None, cart))
    rows.append(("e99999", base + 100, "10.0.0.1", "view_product", 1, None, None, None))
    rows.append(("e99998", base + 100, "10.0.0.1", "view_product", 2, None, None, None))
    return rows


def brute_sessions(rows):
    by_ip = defaultdict(list)
    for r in rows:
        by_ip[r[2]].append((r[1], r[0]))
    starts = {}
    for ip, items in by_ip.items():
        items.sort()
        start, prev = None, None
        for ts, eid in items:
            if prev is None or ts - prev > GAP:
                start = ts
            starts[eid] = start
            prev = ts
    return starts


def test_gap_sessions_match_brute_force(spark):
    rows = make_events()
    df = spark.createDataFrame([(r[0], r[2], r[1]) for r in rows], "event_id string, ip string, time_stamp bigint")
    got = {r.event_id: r.session_start for r in
           gap_sessions(df, "ip", "time_stamp", ["event_id"], GAP, bucket_s=86400).collect()}
    assert got == brute_sessions(rows)


def test_small_buckets_give_the_same_sessions(spark):
    rows = make_events(seed=3)
    df = spark.createDataFrame([(r[0], r[2], r[1]) for r in rows], "event_id string, ip string, time_stamp bigint")
    got = {r.event_id: r.session_start for r in
           gap_sessions(df, "ip", "time_stamp", ["event_id"], GAP, bucket_s=GAP).collect()}
    assert got == brute_sessions(rows)


def test_previous_row_across_buckets(spark):
    rows = [("a", "x", 86399, 1), ("b", "x", 86400, 2), ("c", "x", 86400, 3), ("d", "y", 10, 4)]
    df = spark.createDataFrame(rows, "event_id string, ip string, time_stamp bigint, product_id int")
    got = {r.event_id: (r.prev_time_stamp, r.prev_product_id)
           for r in with_previous(df, "ip", "time_stamp", ["event_id"], ["product_id"]).collect()}
    assert got == {"a": (None, None), "b": (86399, 1), "c": (86400, 2), "d": (None, None)}


def test_components_match_union_find(spark):
    rows = make_events(seed=11)
    events = spark.createDataFrame(rows, schemas.BEHAVIOR_LOG)
    got = {r.ip: (r.component, r.component_ips, r.component_products)
           for r in graph.buyer_product_components(events).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r[3] == "checkout_success" and r[2] is not None:
            for item in r[7] or []:
                if item[0] is not None:
                    parent[find(("ip", r[2]))] = find(("p", item[0]))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        products = [n[1] for n in nodes if n[0] == "p"]
        ips = [n[1] for n in nodes if n[0] == "ip"]
        for ip in ips:
            expected[ip] = (min(products), len(ips), len(products))
    assert got == expected


def test_product_rank_is_the_stationary_vector(spark):
    rows = make_events(seed=5, n=400)
    events = spark.createDataFrame(rows, schemas.BEHAVIOR_LOG)
    got = {r.product_id: r.score for r in graph.product_rank(events).collect()}
    # Brute force: consecutive events per address, then the linear system.
    by_ip = defaultdict(list)
    for r in rows:
        if r[2] is not None and r[4] is not None:
            by_ip[r[2]].append((r[1], r[0], r[4]))
    weights = defaultdict(float)
    for items in by_ip.values():
        items.sort()
        for (t0, _, p0), (t1, _, p1) in zip(items, items[1:]):
            if p0 != p1 and t1 - t0 <= GAP:
                weights[(p0, p1)] += 1
    nodes = sorted({u for u, _ in weights} | {v for _, v in weights})
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = defaultdict(float)
    for (u, _), w in weights.items():
        out[u] += w
    for (u, v), w in weights.items():
        m[index[v], index[u]] = w / out[u]
    dangling = np.array([1.0 if out[p] == 0 else 0.0 for p in nodes])
    g = 0.85 * (m + np.outer(np.ones(n), dangling) / n) + 0.15 / n
    vals, vecs = np.linalg.eig(g)
    v = np.real(vecs[:, np.argmin(np.abs(vals - 1))])
    v = v / v.sum()
    assert set(got) == set(nodes)
    for p in nodes:
        assert got[p] == pytest.approx(v[index[p]], rel=1e-8, abs=1e-12)


def plan_without_adaption(rows):
    """The plan as it is made before the run, which shows what shuffles are used again."""
    spark = rows.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return rows.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_copies_and_sessions_share_a_shuffle(spark):
    rows = make_events()
    events = spark.createDataFrame(rows + rows[:200], schemas.BEHAVIOR_LOG)
    tagged = sessions.sessionize(events)
    assert {r.event_id: r.session_start for r in tagged.collect()} == brute_sessions(rows) and tagged.count() == len(rows)
    # The events, and one summary row per address and hour, by address and by both.
    assert plan_without_adaption(tagged).count("- Exchange hashpartitioning") <= 3


def test_first_events_need_no_join(spark):
    rows = make_events()
    tagged = sessions.sessionize(spark.createDataFrame(rows, schemas.BEHAVIOR_LOG))
    first = sessions.first_events(tagged, 3)
    by_session = defaultdict(list)
    for event_id, start in brute_sessions(rows).items():
        event = next(row for row in rows if row[0] == event_id)
        by_session[event[2], start].append((event[1], event_id))
    expected = {(event_id, step) for events in by_session.values() for step, (_, event_id) in enumerate(sorted(events)[:3], 1)}
    assert {(row.event_id, row.step) for row in first.collect()} == expected
    assert plan_without_adaption(first).count("Join ") == plan_without_adaption(tagged).count("Join ")


def test_conversion_takes_one_pass_over_sessions(spark):
    events = spark.createDataFrame(make_events(), schemas.BEHAVIOR_LOG)
    by_type = sessions.session_entry_conversion(events)
    assert sum(row.sessions for row in by_type.collect()) == len(set(
        (row.ip, row.session_start) for row in sessions.sessionize(events).collect()))
    assert plan_without_adaption(by_type).count("Join ") == plan_without_adaption(sessions.sessionize(events)).count("Join ")
