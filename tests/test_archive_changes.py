"""Gold after changes to the archives against gold computed from scratch."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest

from helpers import as_bag
from regilake.plans.archive_changes import apply_archive_changes, current_gold
from regilake.plans.pipeline import archive_files_to_gold, published_gold

OCTOBER, NOVEMBER = dt.date(2025, 10, 1), dt.date(2025, 11, 1)


@pytest.fixture()
def lake(spark, workdir):
    state = {"runs": 0, "clock": 1_700_000_000}

    def put(name, rows, month=10):
        path = f"{workdir}/landing/2025-{month}/{name}.zip"
        if rows is None:
            os.remove(path)
            return
        os.makedirs(os.path.dirname(path), exist_ok=True)
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zf:
            zf.writestr("part.csv", "".join(";".join(f'"{v}"' for v in row) + "\n" for row in rows))
        with open(path, "wb") as out:
            out.write(buffer.getvalue())
        state["clock"] += 10
        os.utime(path, (state["clock"], state["clock"]))

    def check(**recomputed):
        report = apply_archive_changes(spark, f"{workdir}/landing", f"{workdir}/store")
        state["runs"] += 1
        fresh = archive_files_to_gold(spark, f"{workdir}/landing", f"{workdir}/full{state['runs']}", "full_run", True)
        assert as_bag(current_gold(spark, f"{workdir}/store").collect()) == as_bag(published_gold(spark, fresh).collect())
        months = {"october": OCTOBER, "november": NOVEMBER}
        assert report.recomputed == {months[name]: n for name, n in recomputed.items()}
        return report

    return put, check


def _company(key, size="03"):
    return (key, "NAME", "2062", "49", "1,00", size)


def _partner(key, document, code="49"):
    return (key, "2", "ANA", document, code)


def test_each_kind_of_change(lake):
    put, check = lake
    put("Empresas1", [_company("1"), _company("2"), _company("2", "05"), _company(""), _company("3")])
    check()
    put("Socios1", [_partner("1", "a"), _partner("1", "b"), _partner("2", "a"), _partner("2", "", "23"), _partner("9", "z")])
    check(october=4)  # the three companies with records, and one that has partners only
    put("Socios2", [_partner("1", "a"), _partner("3", "c"), _partner("", "d")])
    check(october=2)
    put("Socios1", [_partner("1", "b"), _partner("2", "a"), _partner("2", "", "23"), _partner("9", "z")])
    check(october=1)  # another row still names document a of company 1
    put("Socios2", None)
    check(october=2)
    assert check().archives == 0
    put("Socios1", [_partner("2", "a"), _partner("1", "b"), _partner("2", "", "23"), _partner("9", "z")])
    check()  # the same rows in another order
    put("Empresas2", [_company(""), _company("4"), _company("1", "01")])
    put("Empresas1", [_company("1"), _company("2")], 11)
    put("Socios1", [_partner("1", "a")], 11)
    check(october=2, november=2)
    put("Empresas2", None)
    put("Socios1", None, 11)
    check(october=2)
    put("Socios1", [], 11)
    check(november=2)
    for name in ("Empresas1", "Socios1"):
        put(name, None)
        put(name, None, 11)
    check()
    put("Empresas1", [_company("1")])
    put("Socios1", [_partner("1", "a", "+23")])
    check(october=1)
