"""Property tests: random records survive a write-then-parse round trip, and
the profile keeps its invariants on random partner tables.  All generated
values are made up."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regilake.operators.profile import (
    attach_counts,
    attach_flags,
    foreign_flags,
    partner_counts,
    profile_rows,
)
from regilake.schemas import PARTNERS
from regilake.sources.bronze import text_records

LATIN1_TEXT = st.text(
    alphabet=st.characters(min_codepoint=32, max_codepoint=255, blacklist_characters="\x7f"),
    max_size=12,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def quote(v: str) -> str:
    return '"' + v.replace('"', '""') + '"'


@SETTINGS
@given(st.lists(st.lists(LATIN1_TEXT, min_size=5, max_size=5), min_size=1, max_size=30))
def test_quoted_fields_round_trip(spark, records):
    rows = [("cnpjs/socios/2025-01-01/socios1.csv", i + 1, ";".join(quote(v) for v in rec).encode("latin-1"))
            for i, rec in enumerate(records)]
    lines = spark.createDataFrame(rows, "arquivo string, linha bigint, conteudo binary")
    got = text_records(lines, PARTNERS, keep=("linha",)).orderBy("linha").collect()
    assert [list(r)[1:6] for r in got] == records


CODES = st.sampled_from(["23", "023", "+23", " 23", "23 ", "22", "2x", "22.0", "-23", "", None, "0049"])
KEYS = st.sampled_from(["00000001", "00000002", "00000003", None])
DOCS = st.sampled_from(["***000001**", "***000002**", "00000000000100", None])
SIZES = st.sampled_from(["03", "3", " 03", "01", None])


@SETTINGS
@given(
    st.lists(st.tuples(KEYS, SIZES), min_size=1, max_size=12),
    st.lists(st.tuples(KEYS, DOCS, CODES), max_size=40),
)
def test_profile_invariants(spark, companies, partners):
    month = dt.date(2025, 1, 1)
    c = spark.createDataFrame([(k, s, month) for k, s in companies],
                              "cnpj string, cod_porte string, data_arquivo date")
    p = spark.createDataFrame([(k, d, code, month) for k, d, code in partners],
                              "cnpj string, documento_socio string, codigo_qualificacao_socio string, "
                              "data_arquivo date")
    merged = profile_rows(c, p)
    rows = merged.collect()
    assert len(rows) == len(companies)
    for r in rows:
        assert r.qtde_socios is not None and r.flag_socio_estrangeiro is not None
        assert r.doc_alvo is not None
        if r.doc_alvo:
            assert r.qtde_socios > 1 and r.cod_porte == "03"
        if r.cnpj is None:
            assert (r.qtde_socios, r.flag_socio_estrangeiro, r.doc_alvo) == (0, False, False)
    doubled = profile_rows(c, p.unionByName(p))

    def key(r):
        return repr(tuple(r))

    assert sorted(map(key, doubled.collect())) == sorted(map(key, rows))
    two_joins = attach_flags(attach_counts(c, partner_counts(p)), foreign_flags(p))
    cols = ["cnpj", "cod_porte", "data_arquivo", "qtde_socios", "flag_socio_estrangeiro"]
    assert sorted(map(key, two_joins.select(*cols).collect())) == sorted(
        map(key, merged.select(*cols).collect()))
    assert merged.where(F.col("qtde_socios") < 0).count() == 0
