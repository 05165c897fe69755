"""Ownership graph against brute force, approximations against exact counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from regilake.operators.approx import (
    approx_distinct_documents,
    approx_partner_counts,
    capital_quantiles,
)
from regilake.operators.profile import partner_counts
from regilake.sources.lake import Lake

LINKS = "owner_cnpj string, owned_cnpj string"


def brute_components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    seen, out = set(), {}
    for start in sorted(adj):
        if start in seen:
            continue
        comp, queue = [], deque([start])
        seen.add(start)
        while queue:
            n = queue.popleft()
            comp.append(n)
            for m in adj[n]:
                if m not in seen:
                    seen.add(m)
                    queue.append(m)
        for n in comp:
            out[n] = (min(comp), len(comp))
    return out


def brute_owners(edges):
    out_edges = defaultdict(set)
    nodes, has_in = set(), set()
    for a, b in set(edges):
        if a == b:
            continue
        out_edges[a].add(b)
        nodes |= {a, b}
        has_in.add(b)
    tops = nodes - has_in
    rows = {}
    for t in tops:
        dist, queue = {t: 0}, deque([t])
        while queue:
            n = queue.popleft()
            for m in out_edges[n]:
                if m not in dist:
                    dist[m] = dist[n] + 1
                    queue.append(m)
        for n, d in dist.items():
            if d > 0:
                rows[(n, t)] = d
    result = Counter((n, t, d) for (n, t), d in rows.items())
    reached = {n for n, _ in rows}
    for n in has_in - reached:
        result[(n, None, None)] += 1
    return result


HAND_EDGES = [
    ("A", "B"), ("B", "C"), ("C", "D"), ("X", "C"),  # two tops over a chain
    ("P", "Q"), ("Q", "P"), ("Q", "R"),              # a cycle with no top owner
    ("S", "S"),                                      # a self-link adds nothing
    ("T", "U"), ("U", "V"), ("V", "U"),              # a top above a cycle
]


def test_approx_partner_counts_within_bounds(spark, medium_dir):
    partners = Lake(spark, medium_dir).partners()
    exact = {(r.data_arquivo, r.cnpj): r.qtde_socios for r in partner_counts(partners).collect()}
    approx = {(r.data_arquivo, r.cnpj): r.qtde_socios_approx
              for r in approx_partner_counts(partners).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        est = approx[key]
        assert abs(est - n) <= 0.05 * n + 1
        if n <= 100:
            assert abs(est - n) <= 2
        if est == 0:
            assert n == 0


def test_approx_distinct_documents_within_two_percent(spark, medium_dir):
    partners = Lake(spark, medium_dir).partners()
    exact = partners.groupBy("data_arquivo").agg(
        F.count_distinct("documento_socio").alias("d"), F.count_distinct("cnpj").alias("c"))
    got = {r.data_arquivo: r for r in approx_distinct_documents(partners).collect()}
    for r in exact.collect():
        assert abs(got[r.data_arquivo].documents - r.d) <= 0.02 * r.d
        assert abs(got[r.data_arquivo].companies - r.c) <= 0.02 * r.c


def test_capital_quantiles_rank_error(spark, medium_dir):
    companies = Lake(spark, medium_dir).companies()
    groups = defaultdict(list)
    for r in companies.where("capital_social is not null and cod_porte in ('00','01','03','05')").collect():
        groups[(r.data_arquivo, r.cod_porte)].append(r.capital_social)
    for r in capital_quantiles(companies).collect():
        values = sorted(groups[(r.data_arquivo, r.cod_porte)])
        n = len(values)
        assert r.n == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == pytest.approx(v, rel=1e-6)]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
