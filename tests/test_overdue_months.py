"""Overdue months are reported once, however archives are grouped and wherever the stream stops."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from regilake.streaming.overdue import OverdueReporter, read_overdue_months, start_overdue_months

START = datetime(2025, 1, 10, tzinfo=timezone.utc)

#: Archives made up for the test: name and hours after START at which it landed.
ARCHIVES = [
    ("2025-01/Empresas1.zip", 0),
    ("2025-02/Socios1.zip", 10),
    ("2025-03/Empresas1.zip", 20),
    ("2025-03/notes.zip", 30),
    ("2025-01/Socios1.zip", 96),  # at the deadline
    ("2025-02/Empresas1.zip", 107),  # an hour after it
    ("2025-04/Socios1.zip", 116),  # at the deadline of 2025-03, which has not passed
    ("2025-04/Empresas1.zip", 117),
    ("2025-03/Socios1.zip", 300),
    ("2025-05/Empresas1.zip", 301),
]


def expected(archives):
    """The same by plain Python, over all archives at once."""
    first = {}
    for name, hour in archives:
        kind = {"E": "empresas", "S": "socios"}.get(name[8])
        if kind:
            first.setdefault(name[:7], {}).setdefault(kind, hour)
    last, found = max(h for n, h in archives if n[8] in "ES"), set()
    for month, landed in first.items():
        start = min(landed.values())
        for kind in ("empresas", "socios"):
            if last > start + 96 and landed.get(kind, 10_000) > start + 96:
                found.add((f"{month}-01", kind, start, start + 96))
    return found


def reports(spark, out):
    def hours(t):
        return round((t.astimezone(timezone.utc) - START) / timedelta(hours=1), 3)

    rows = read_overdue_months(spark, out).collect()
    found = [(str(r.data_arquivo), r.missing, hours(r.first_landed), hours(r.deadline)) for r in rows]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("stops,files", [((10,), 100), ((4, 8, 10), 2)])
def test_each_overdue_month_is_reported_once(spark, workdir, stops, files):
    landing, out, checkpoint = (os.path.join(workdir, d) for d in ("landing", "out", "checkpoint"))
    done = 0
    for stop in stops:
        for name, hour in ARCHIVES[done:stop]:
            path = os.path.join(landing, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as file:
                file.write(b"any content")
            os.utime(path, (START.timestamp() + hour * 3600,) * 2)
        done = stop
        start_overdue_months(spark, f"{landing}/*/*.zip", out, checkpoint, max_files_per_trigger=files).awaitTermination()
        assert reports(spark, out) == expected(ARCHIVES[:stop])
    assert {r[0] for r in reports(spark, out)} == {"2025-02-01", "2025-03-01"}


def test_a_repeated_batch_changes_nothing(spark, workdir):
    reporter = OverdueReporter(workdir, 96)
    rows = [(f"x/{n}", START + timedelta(hours=h)) for n, h in ARCHIVES]
    batches = [spark.createDataFrame(part, "path string, modification_time timestamp") for part in (rows[:5], rows[5:9], rows[9:])]
    for batch_id in (0, 0, 1, 1, 2, 2):
        reporter(batches[batch_id], batch_id)
    assert reports(spark, workdir) == expected(ARCHIVES)
