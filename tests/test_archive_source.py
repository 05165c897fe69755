"""Archive files as a data source, in folders with odd names, one dataset at a time."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from helpers import as_bag
from regilake.plans.pipeline import archive_files_to_gold
from regilake.plans.single_dataset import archives_to_silver
from regilake.schemas import COMPANIES
from regilake.sources.archive_source import PUSHDOWN, archive_file_lines
from regilake.sources.archives import select_archives, unpack_lines
from regilake.sources.bronze import typed_records
from regilake.sources.lake import Lake


@pytest.fixture()
def landing(spark, small_dir, workdir):
    """The landed archives as files, in a folder with a space, an accent and a percent sign."""
    root = f"{workdir}/São Paulo 100%"
    for row in Lake(spark, small_dir).archives().collect():
        path = f"{root}/{row.path}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(row.content)
    return root


def test_rows_equal_those_of_the_archive_table(spark, small_dir, landing):
    want = unpack_lines(select_archives(Lake(spark, small_dir).archives(), with_content=True))
    assert as_bag(archive_file_lines(spark, landing).collect()) == as_bag(want.collect())


def test_filters_open_only_the_archives_they_name(spark, landing):
    month = dt.date(2025, 10, 1)
    whole = archive_file_lines(spark, landing)
    want = as_bag(whole.where((F.col("dataset") == "empresas") & (F.col("data_arquivo") == month)).collect())
    for base, _, names in os.walk(landing):
        for name in names:
            if "2025-10" not in base or name.startswith("Socios"):
                open(f"{base}/{name}", "wb").close()
    assert as_bag(archive_file_lines(spark, landing, ["empresas"], [month]).collect()) == want
    spark.conf.set(PUSHDOWN, "true")
    try:
        lines = archive_file_lines(spark, landing)
        chosen = lines.where((F.col("dataset") == "empresas") & F.col("data_arquivo").isin(month, dt.date(2030, 1, 1)))
        assert as_bag(chosen.collect()) == want
        assert lines.where("dataset = 'none'").isEmpty()
    finally:
        spark.conf.unset(PUSHDOWN)
    with pytest.raises(Exception, match="cannot read archive"):
        archive_file_lines(spark, landing).collect()


def test_one_task_for_each_member(spark, workdir):
    os.makedirs(f"{workdir}/2025-01")
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        zf.writestr("a/", "")
        for name in "bcd":
            zf.writestr(f"a/{name}.csv", f'"{name}"\n' * 3)
    with open(f"{workdir}/2025-01/Empresas7.zip", "wb") as out:
        out.write(buffer.getvalue())
    rows = archive_file_lines(spark, workdir).select("*", F.spark_partition_id().alias("task")).collect()
    assert {(r.member, r.linha, r.page) for r in rows} == {(f"a/{n}.csv", i, 7) for n in "bcd" for i in (1, 2, 3)}
    assert len({r.task for r in rows}) == 3


def test_companies_alone_reach_silver(spark, small_dir, landing, workdir):
    months = [dt.date(2025, m, 1) for m in (9, 11)]
    selected = select_archives(Lake(spark, small_dir).archives(), ["empresas"], months, with_content=True)
    want = as_bag(typed_records(unpack_lines(selected), COMPANIES).collect())
    for base, _, names in os.walk(landing):
        for name in names:
            if name.startswith("Socios"):
                open(f"{base}/{name}", "wb").close()
    assert as_bag(archives_to_silver(spark, landing, f"{workdir}/lake", "empresas", months).collect()) == want
    assert sorted(os.listdir(f"{workdir}/lake/silver")) == ["empresas"]


def test_gold_from_a_folder_with_an_odd_name(spark, landing, workdir):
    report = archive_files_to_gold(spark, landing, f"{workdir}/lake", table="odd_folder", relocate_table=True)
    assert [m.month for m in report.computed] == [9, 10]
