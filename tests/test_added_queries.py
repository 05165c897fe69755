"""Capital changes, partner tenure and ownership depth against brute force."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from regilake.operators.history import capital_changes_job, partner_tenure_job


def _prev_month(d: dt.date) -> dt.date:
    return dt.date(d.year - (d.month == 1), 12 if d.month == 1 else d.month - 1, 1)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_capital_changes(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    values = defaultdict(list)
    for r in pq.read_table(os.path.join(root, "empresas.parquet")).to_pylist():
        if r["cnpj"] is not None:
            values[(r["data_arquivo"], r["cnpj"])].append(r["capital_social"])
    single = {k: v[0] for k, v in values.items() if None not in v and len(set(v)) == 1}
    want = set()
    for (m, key), cap in single.items():
        prev = single.get((_prev_month(m), key))
        if prev is not None and prev != cap:
            want.add((m, key, prev, cap))
    got = {(r.data_arquivo, r.cnpj, r.prev_capital, r.capital) for r in capital_changes_job(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_partner_tenure(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    present = set()
    months = set()
    for r in pq.read_table(os.path.join(root, "socios.parquet")).to_pylist():
        months.add(r["data_arquivo"])
        if r["cnpj"] is not None and r["documento_socio"] is not None:
            present.add((r["data_arquivo"], r["cnpj"], r["documento_socio"]))
    first = min(months)
    per_key = defaultdict(list)
    for m, key, doc in present:
        t, p = 1, _prev_month(m)
        while (p, key, doc) in present:
            t, p = t + 1, _prev_month(p)
        per_key[(m, key)].append(t)
    got = {(r.data_arquivo, r.cnpj): r for r in partner_tenure_job(spark, root).collect()}
    assert got.keys() == per_key.keys()
    for k, ts in per_key.items():
        r = got[k]
        assert r.partners == len(ts) and r.max_tenure == max(ts)
        assert r.new_partners == (sum(1 for t in ts if t == 1) if k[0] > first else 0)
        assert r.avg_tenure == pytest.approx(sum(ts) / len(ts))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_target_rule_sensitivity(spark, which):
    import brute
    from regilake.operators.analytics import target_rule_sensitivity_job

    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    comp = pq.read_table(os.path.join(root, "empresas.parquet")).to_pylist()
    part = pq.read_table(os.path.join(root, "socios.parquet")).to_pylist()
    want = Counter()
    for c, (m, key, n, _, target) in zip(comp, brute.profile(comp, part)):
        code = c["cod_porte"]
        if code is None or target or code == "03" or n <= 1:
            continue
        squeezed = code.replace(" ", "")
        if (squeezed.rjust(2, "0") if len(squeezed) < 2 else squeezed) == "03":
            want[(m, key, code, n)] += 1
    got = Counter(tuple(r) for r in target_rule_sensitivity_job(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_partner_concentration(spark, which):
    from regilake.operators.analytics import partner_concentration_job

    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    per_month = defaultdict(Counter)
    for r in pq.read_table(os.path.join(root, "socios.parquet")).to_pylist():
        if r["cnpj"] is not None:
            per_month[r["data_arquivo"]][r["cnpj"]] += 1
    got = {r.data_arquivo: r for r in partner_concentration_job(spark, root).collect()}
    assert got.keys() == per_month.keys()
    for m, counts in per_month.items():
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        total = sum(counts.values())
        r = got[m]
        assert r.partner_rows == total
        for t in (1, 10, 100):
            top = sum(n for _, n in ordered[:t])
            assert getattr(r, f"top{t}_rows") == top
            assert getattr(r, f"top{t}_share") == pytest.approx(top / total)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_foreign_partner_trend(spark, which):
    import brute
    from regilake.operators.history import foreign_partner_trend_job

    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    part = pq.read_table(os.path.join(root, "socios.parquet")).to_pylist()
    months = {r["data_arquivo"] for r in part}
    flagged = {(r["data_arquivo"], r["cnpj"]) for r in part
               if r["cnpj"] is not None and brute.is_foreign(r["codigo_qualificacao_socio"])}
    want = set()
    for m in months:
        if m == min(months):
            continue
        p = _prev_month(m)
        keys = {k for mm, k in flagged if mm in (m, p)}
        for k in keys:
            now, before = (m, k) in flagged, (p, k) in flagged
            if now and not before:
                want.add((m, k, "gained"))
            elif before and not now:
                want.add((m, k, "lost"))
    got = {tuple(r) for r in foreign_partner_trend_job(spark, root).collect()}
    assert got == want
