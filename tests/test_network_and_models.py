"""Network analyses, clustering and sketches against brute-force versions."""

import heapq
import os
from collections import defaultdict, deque

import numpy as np
import pytest

from compare import data_root
from odflow.plans import catalog


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def rows(spark, base):
    segs = catalog._segments(spark, base)
    return [(r.PNRHash, r.orig_ap_cd, r.destn_ap_cd, r.OPT_ALN_CD, r.PAX_CNT)
            for r in segs.select("PNRHash", "orig_ap_cd", "destn_ap_cd", "OPT_ALN_CD", "PAX_CNT").collect()]


def _edges(rows):
    w = defaultdict(int)
    for _, o, d, _, _ in rows:
        if o is not None and d is not None and o != d:
            w[(o, d)] += 1
    return w


def _source(rows):
    n = defaultdict(int)
    for _, o, _, _, _ in rows:
        if o is not None:
            n[o] += 1
    return min(n, key=lambda c: (-n[c], c))


def test_components(spark, base, rows):
    nodes = {c for _, o, d, _, _ in rows for c in (o, d) if c is not None}
    adj = defaultdict(set)
    for (o, d) in _edges(rows):
        adj[o].add(d)
        adj[d].add(o)
    want, seen = {}, set()
    for n in sorted(nodes):
        if n in seen:
            continue
        comp, todo = [], [n]
        seen.add(n)
        while todo:
            v = todo.pop()
            comp.append(v)
            for u in adj[v] - seen:
                seen.add(u)
                todo.append(u)
        for v in comp:
            want[v] = (min(comp), len(comp))
    got = {r.airport: (r.component, r.component_size) for r in catalog.route_network_components(spark, base).collect()}
    assert got == want


def test_hub_hops(spark, base, rows):
    adj = defaultdict(set)
    for (o, d) in _edges(rows):
        adj[o].add(d)
    src = _source(rows)
    want, q = {src: 0}, deque([src])
    while q:
        v = q.popleft()
        for u in adj[v]:
            if u not in want:
                want[u] = want[v] + 1
                q.append(u)
    assert {r.airport: r.hops for r in catalog.hub_hops(spark, base).collect()} == want


def test_shortest_route_km(spark, base, rows):
    km = {(r.orig_ap_cd, r.destn_ap_cd): r.leg_km for r in catalog.route_leg_volume(spark, base).collect()}
    adj = defaultdict(list)
    for (o, d) in _edges(rows):
        if km.get((o, d)) is not None:
            adj[o].append((d, round(km[(o, d)] * 1000)))
    src = _source(rows)
    best, heap = {}, [(0, 0, src)]
    while heap:
        dist, legs, v = heapq.heappop(heap)
        if v in best:
            continue
        best[v] = (dist, legs)
        for u, w in adj[v]:
            if u not in best:
                heapq.heappush(heap, (dist + w, legs + 1, u))
    got = {r.airport: (round(r.km * 1000), r.legs) for r in catalog.shortest_route_km(spark, base).collect()}
    assert got == best


def test_airport_rank(spark, base, rows):
    w = _edges(rows)
    nodes = sorted({c for e in w for c in e})
    ix = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(int)
    for (o, _), c in w.items():
        out[o] += c
    m = np.zeros((n, n))
    for (o, d), c in w.items():
        m[ix[d], ix[o]] = c / out[o]
    dangling = np.array([out[c] == 0 for c in nodes], dtype=float)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (m @ r + dangling @ r / n)
    got = {row.airport: row.score for row in catalog.airport_rank(spark, base).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for c in nodes:
        assert got[c] == pytest.approx(r[ix[c]], rel=1e-7, abs=1e-12)


def test_airport_kmeans(spark, base):
    pts = sorted((r.ap_cd_val, r.lat, r.lon) for r in catalog.airport_coordinates(spark, base).collect())
    xy = np.array([[la, lo] for _, la, lo in pts])
    c = xy[:8].copy()
    assign = None
    while True:
        d2 = ((xy[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        new = d2.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(8):
            if (assign == j).any():
                c[j] = xy[assign == j].mean(axis=0)
    got = {r.ap_cd_val: r for r in catalog.airport_kmeans(spark, base).collect()}
    for (code, _, _), j in zip(pts, assign):
        assert got[code].cluster == j
        assert got[code].centre_lat == pytest.approx(c[j][0], abs=1e-9)
        assert got[code].centre_lon == pytest.approx(c[j][1], abs=1e-9)


def test_sketch_bounds(spark, base, rows):
    exact = defaultdict(set)
    legs = defaultdict(int)
    for p, o, d, _, _ in rows:
        if o is not None and d is not None:
            legs[(o, d)] += 1
            if p is not None:
                exact[(o, d)].add(p)
    for r in catalog.approx_distinct_bookings_by_route(spark, base).collect():
        k = (r.orig_ap_cd, r.destn_ap_cd)
        assert r.legs == legs[k]
        assert abs(r.bookings_estimate - len(exact[k])) <= 0.1 * len(exact[k])
    total = sum(legs.values())
    top = {(r.orig_ap_cd, r.destn_ap_cd): r.legs_estimate for r in catalog.approx_top_routes(spark, base).collect()}
    for k, c in legs.items():
        if c >= 0.002 * total:
            assert k in top
        if k in top:
            assert c >= 0.0015 * total and abs(top[k] - c) <= 0.0005 * total


def test_quantiles_within_rank_bound(spark, base):
    from odflow.operators.sketches import journey_distances
    from odflow.plans.catalog import _both

    values = sorted(r.od_distance for r in journey_distances(*_both(spark, base)).collect() if r.od_distance is not None)
    n = len(values)
    for r in catalog.approx_journey_distance_quantiles(spark, base).collect():
        assert r.journeys == n
        target = int(np.ceil(r.p * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == r.distance_km]
        assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_sample_keeps_whole_bookings(spark, base):
    from odflow.operators.sketches import sample_bookings

    segs = catalog._segments(spark, base)
    s = sample_bookings(segs, 0.1)
    kept = {r.PNRHash for r in s.select("PNRHash").distinct().collect()}
    per = defaultdict(int)
    for r in segs.where("PNRHash IS NOT NULL").select("PNRHash").collect():
        per[r.PNRHash] += 1
    assert s.count() == sum(per[p] for p in kept)
    assert 0.05 < len(kept) / len(per) < 0.15
    assert kept == {r.PNRHash for r in sample_bookings(segs.repartition(5), 0.1).select("PNRHash").distinct().collect()}
