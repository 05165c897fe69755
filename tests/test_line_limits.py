"""Lines, archives and months at the edges of what the register may send."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from regilake.functions.parsing import csv_field, csv_fields, csv_record, field_count, parse_int
from regilake.functions.rules import is_foreign
from regilake.operators.approx import approx_partner_counts
from regilake.operators.components import connected_components
from regilake.sources.archives import ArchiveError, _list_batches
from regilake.sources.exports import export_csv, read_csv_export

#: Lines and their first three fields; made up for the test.
LINES = {
    ";A;49": (None, "A", "49"),
    '"12345678"x;b': ('"12345678"x', "b", None),
    '"a;""b""";;"c"': ('a;"b"', None, "c"),
    "\x00;x;y": ("\x00", "x", "y"),
    "a" + ";b" * 21_000: ("a", "b", "b"),
    ";" * 21_000 + "z": (None, None, None),
}


def test_both_splitters_agree(spark):
    df = spark.createDataFrame([(k,) for k in LINES], "line string")
    record = csv_record("line", ["a", "b", "c"])
    fields = csv_fields(F.col("line"))
    rows = df.select(
        "line", record.alias("r"), F.array(*[csv_field(fields, k) for k in (1, 2, 3)]).alias("f"),
        field_count(fields).alias("n"),
    ).collect()
    for r in rows:
        assert tuple(r.r) == LINES[r.line] == tuple(r.f)
    assert {r.line: r.n for r in rows}[";A;49"] == 3


def test_line_ends_are_not_digits(spark):
    df = spark.createDataFrame([("23",), ("23\r",), ("23\x85",), ("23\n",)], "c string")
    rows = df.select(is_foreign("c"), parse_int("c")).collect()
    assert [tuple(r) for r in rows] == [(True, 23)] + [(False, None)] * 3


def test_export_keeps_spaces_and_empty_texts(spark, workdir):
    df = spark.createDataFrame([(" 123 ", 1), ("", 2), (None, 3)], "a string, b int")
    export_csv(df, workdir + "/csv")
    got = read_csv_export(spark, workdir + "/csv", df.schema)
    assert sorted(got.collect(), key=lambda r: r.b) == df.collect()


def test_an_empty_document_counts_as_one(spark):
    df = spark.createDataFrame([("m", "k", ""), ("m", "n", None)], "data_arquivo string, cnpj string, documento_socio string")
    got = {r.cnpj: r.qtde_socios_approx for r in approx_partner_counts(df).collect()}
    assert (got["k"], got["n"] or 0) == (1, 0)


def test_damaged_data_names_the_archive():
    import pyarrow as pa

    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.csv", "line;" * 5000)
    data = bytearray(packed.getvalue())
    data[40:60] = b"\xff" * 20
    batch = pa.record_batch([pa.array(["x/1.zip"]), pa.array([bytes(data)])], ["path", "content"])
    with pytest.raises(ArchiveError, match="x/1.zip"):
        list(_list_batches([batch]))


def test_a_long_chain_is_one_component(spark):
    order = sorted(range(300), key=lambda k: k * 7919 % 10007)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (5, 5)], "a int, b int")
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == dict.fromkeys(range(300), 0) | {900: 900, 901: 900}
