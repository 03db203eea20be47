"""Route network: hops and PageRank against plain Python and NumPy."""

from __future__ import annotations

from collections import deque

import numpy as np

from tarmac.operators import network

# A made-up route network with a dangling airport (E) and an unreachable one (F).
FLIGHTS = [("A", "B")] * 3 + [("A", "C"), ("B", "C"), ("C", "A"), ("C", "D"), ("D", "E"), ("F", "A")]


def _edges(spark):
    return network.route_edges(spark.createDataFrame(FLIGHTS, "Origin string, Dest string"))


def test_hops_match_breadth_first_search(spark):
    got = {r["Airport"]: r["Hops"] for r in network.hops_from(_edges(spark), "A").collect()}
    adj = {}
    for a, b in FLIGHTS:
        adj.setdefault(a, set()).add(b)
    want, todo = {"A": 0}, deque(["A"])
    while todo:
        u = todo.popleft()
        for v in adj.get(u, ()):
            if v not in want:
                want[v] = want[u] + 1
                todo.append(v)
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    got = {r["Airport"]: r["Rank"] for r in network.pagerank(_edges(spark)).collect()}
    nodes = sorted({x for e in FLIGHTS for x in e})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in FLIGHTS:
        w[ix[a], ix[b]] += 1
    r = np.full(n, 1 / n)
    for _ in range(2000):
        out = w.sum(1)
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node in nodes:
        assert abs(got[node] - r[ix[node]]) / r[ix[node]] < 1e-5
