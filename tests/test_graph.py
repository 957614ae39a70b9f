"""Graph jobs against plain-Python versions on the same edges."""

from __future__ import annotations

import collections

import numpy as np
from pyspark.sql import functions as F

from flightlegs.operators import graph as G
from flightlegs.plans import network
from flightlegs.session import configure_session
from flightlegs.sources.tables import read_passenger_legs


def test_components_on_made_up_groups(spark):
    configure_session(spark)
    # made-up bookings: a chain b1-b2-b3 links a..e; f travels alone
    groups = [("b1", "a"), ("b1", "b"), ("b2", "b"), ("b2", "c"), ("b3", "c"), ("b3", "e"), ("b3", "d"),
              ("b4", "f"), ("b5", "g"), ("b5", "h"), ("b5", "g")]
    df = spark.createDataFrame(groups, "grp string, member string")
    edges = G.star_edges(df, "grp", "member")
    vertices = df.select(F.col("member").alias("vertex")).distinct()
    got = {r.vertex: r.component for r in G.connected_components(vertices, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "f": "f", "g": "g", "h": "g"}
    assert edges.count() == 2 * (1 + 1 + 2 + 0 + 1)


def test_long_badly_numbered_chain_is_one_component(spark):
    configure_session(spark)
    order = [0, *range(999, 0, -1)]  # made-up chain 0, 999, 998, ..., 1
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    vertices = spark.range(1001).select(F.col("id").alias("vertex"))
    got = {r.vertex: r.component for r in G.connected_components(vertices, edges).collect()}
    assert got == {**dict.fromkeys(range(1000), 0), 1000: 1000}


def test_components_match_union_find_on_random_graphs(spark):
    configure_session(spark)
    rng = np.random.default_rng(5)
    pairs = [tuple(map(int, p)) for p in rng.integers(0, 300, (220, 2))]
    label = list(range(300))
    for a, b in pairs * 300:
        if label[a] != label[b]:
            label[a] = label[b] = min(label[a], label[b])
    edges = spark.createDataFrame(pairs, "src long, dst long")
    vertices = spark.range(300).select(F.col("id").alias("vertex"))
    got = {r.vertex: r.component for r in G.connected_components(vertices, edges).collect()}
    assert [got[v] for v in range(300)] == label


def test_travel_parties_match_union_find(spark, medium):
    got = {r.uci: (r.party, r.party_size) for r in network.travel_party_components(spark, medium).collect()}
    from flightlegs.operators.bookings import classify_booking_lines
    from flightlegs.sources.tables import read_booking_lines
    rows = (classify_booking_lines(read_booking_lines(spark, medium), keep=["line"])
            .where("error IS NULL").select("passengers.uci").collect())
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (ucis,) in rows:
        for u in ucis:
            find(u)
        for u in ucis[1:]:
            a, b = find(ucis[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(set)
    for u in parent:
        members[find(u)].add(u)
    expected = {u: (min(m), len(m)) for m in members.values() for u in m}
    assert got == expected


def _power_iteration(edges: dict[tuple[str, str], float], d: float = 0.85) -> dict[str, float]:
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = collections.defaultdict(float)
    for (u, _), w in edges.items():
        out[u] += w
    m = np.zeros((n, n))
    for (u, v), w in edges.items():
        m[idx[v], idx[u]] += w / out[u]
    dangling = np.array([out[x] == 0 for x in nodes], dtype=float)
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = (1 - d) / n + d * (m @ x + dangling @ x / n)
        if np.abs(nxt - x).sum() < 1e-15:
            break
        x = nxt
    return dict(zip(nodes, x))


def test_route_rank_matches_power_iteration(spark, medium):
    got = {r.airport: r.score for r in network.route_network_rank(spark, medium).collect()}
    rows = (read_passenger_legs(spark, medium).where("booking_status = 'CONFIRMED'")
            .where("origin_airport IS NOT NULL AND destination_airport IS NOT NULL "
                   "AND origin_airport != destination_airport")
            .groupBy("origin_airport", "destination_airport").count().collect())
    expected = _power_iteration({(r[0], r[1]): float(r[2]) for r in rows})
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9


def test_hub_reachability_matches_bfs(spark, medium):
    got = {r.airport: r.hops for r in network.hub_reachability(spark, medium).collect()}
    legs = read_passenger_legs(spark, medium)
    start = network.busiest_origin(legs)
    edges = collections.defaultdict(set)
    for r in (legs.where("booking_status = 'CONFIRMED' AND origin_airport IS NOT NULL "
                         "AND destination_airport IS NOT NULL")
              .select("origin_airport", "destination_airport").distinct().collect()):
        edges[r[0]].add(r[1])
    hops, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for u in frontier:
            for v in edges[u]:
                if v not in hops:
                    hops[v] = hops[u] + 1
                    nxt.append(v)
        frontier = nxt
    assert got == hops
