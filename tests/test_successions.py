"""Successions equal a search over all pairs of companies.  The register is made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from regilake.operators.successions import company_successions

MONTHS = [dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1)]


def _expected(companies, partners):
    months, people = {}, {}
    for cnpj, month in companies:
        if cnpj is not None:
            months.setdefault(cnpj, set()).add(month)
    for cnpj, month, document, name in partners:
        if None not in (cnpj, document, name):
            people.setdefault((cnpj, month), set()).add((document, name))
    found = set()
    for old, held in months.items():
        for new, later in months.items():
            if max(held) < MONTHS[-1] and MONTHS[MONTHS.index(max(held)) + 1] == min(later):
                before = people.get((old, max(held)), set())
                shared = before & people.get((new, min(later)), set())
                if shared and 2 * len(shared) >= len(before):
                    found.add((min(later), old, new, len(before), len(shared)))
    return found


def test_successions_equal_all_pairs(spark):
    rng = random.Random(5)
    companies, partners = [(None, MONTHS[0]), (None, MONTHS[1])], []
    for k in range(60):
        start = rng.randrange(4)
        for month in MONTHS[start : rng.randint(start, 3) + 1]:
            companies += [(str(k), month)] * rng.randint(1, 2)
            for _ in range(rng.randint(0, 4)):
                partners.append((rng.choice([str(k)] * 9 + [None]), month, rng.choice(["1", "2", "3", None]), rng.choice("AB")))
    got = company_successions(
        spark.createDataFrame(companies, "cnpj string, data_arquivo date"),
        spark.createDataFrame(partners, "cnpj string, data_arquivo date, documento_socio string, nome_socio string"),
    ).collect()
    want = _expected(companies, partners)
    assert len(want) > 20 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_empty_register(spark):
    companies = spark.createDataFrame([], "cnpj string, data_arquivo date")
    partners = spark.createDataFrame([], "cnpj string, data_arquivo date, documento_socio string, nome_socio string")
    assert company_successions(companies, partners).count() == 0
