"""Snapshot-month helpers.  A snapshot month is the first day of the month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(value: Column | str) -> Column:
    """First day of the month of a date, timestamp or ``yyyy-MM[-dd]`` text."""
    return F.trunc(F.to_date(_col(value)), "month")


def month_text(value: Column | str) -> Column:
    """A snapshot date formatted as ``yyyy-MM``, as archive folders name it."""
    return F.date_format(_col(value), "yyyy-MM")


def month_from_path(path: Column | str) -> Column:
    """Snapshot month of a landed file.

    Landed bronze files sit under ``.../{yyyy-MM-dd}/file`` and archives under
    ``.../{yyyy-MM}/file``; either folder name gives the first of the month.
    Null when the path carries no such folder.
    """
    folder = F.regexp_extract(_col(path), r"(?:^|/)([0-9]{4}-[0-9]{2})(?:-[0-9]{2})?/[^/]*$", 1)
    parsed = F.try_to_timestamp(F.concat(folder, F.lit("-01")), F.lit("yyyy-MM-dd"))
    return F.when(folder != "", parsed.cast("date"))
