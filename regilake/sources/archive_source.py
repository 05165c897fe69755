"""Archive files as a Spark data source: a row per line, a task per ZIP member.

Filters on dataset, month and page choose archives by their paths, so the others
are never opened.  Spark hands filters to a Python source only where
``spark.sql.python.filterPushdown.enabled`` is set; ``archive_file_lines`` also
takes them as arguments, which always works.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from regilake.schemas import BRONZE_LINES, dataset
from regilake.sources.archive_files import open_archive, open_location
from regilake.sources.archives import ARCHIVE_NAME, PREFIX_TO_DATASET, member_batches

SOURCE = "register_archives"
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
KEYS = ("dataset", "data_arquivo", "page")
#: Central directories read at a time while a scan is planned.
OPEN_AT_ONCE = 16


def archive_key(path: str) -> tuple[str, dt.date, int] | None:
    """Dataset, month and page of an archive's path; none for other files."""
    name = re.search(ARCHIVE_NAME, path)
    folder = re.search(r"(?:^|/)([0-9]{4})-(0[1-9]|1[0-2])(?:-[0-9]{2})?/[^/]*\Z", path)
    if not name or not folder or name[1] not in PREFIX_TO_DATASET or int(name[2]) >= 1 << 31:
        return None
    return PREFIX_TO_DATASET[name[1]], dt.date(int(folder[1]), int(folder[2]), 1), int(name[2])


@dataclass
class Member(InputPartition):
    """One file inside an archive."""

    path: str
    key: tuple
    entry: int


class ArchiveReader(DataSourceReader):
    """Plans a task for every member of the chosen archives under a folder."""

    def __init__(self, folder: str, chosen: dict[str, list]):
        self.folder = folder
        self.chosen = {column: set(values) for column, values in chosen.items()}

    def _is_chosen(self, key: tuple | None) -> bool:
        return key is not None and all(v in self.chosen.get(column, {v}) for column, v in zip(KEYS, key))

    def partitions(self) -> list[Member]:
        fs, base = open_location(self.folder)
        files = fs.get_file_info(pafs.FileSelector(base, recursive=True))
        archives = [(f.path, archive_key(f.path)) for f in files if f.type == pafs.FileType.File]

        def members(archive: tuple) -> list[Member]:
            with open_archive(fs, archive[0]) as zf:
                return [Member(*archive, i) for i, info in enumerate(zf.infolist()) if not info.is_dir()]

        with ThreadPoolExecutor(OPEN_AT_ONCE) as pool:
            listed = pool.map(members, sorted(a for a in archives if self._is_chosen(a[1])))
            return [member for group in listed for member in group]

    def read(self, partition: Member | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no archive was chosen
            return
        fs, _ = open_location(self.folder)
        with open_archive(fs, partition.path) as zf:
            yield from member_batches(zf, zf.infolist()[partition.entry], partition.path, partition.key)


class FilteredArchiveReader(ArchiveReader):
    """Also takes the filters of the query."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for given in filters:
            column = given.attribute[0] if isinstance(given, (EqualTo, In)) else None
            if column not in KEYS:
                yield given
                continue
            values = {given.value} if isinstance(given, EqualTo) else set(given.value)
            self.chosen[column] = self.chosen.get(column, values) & values


class ArchiveSource(DataSource):
    """``spark.read.format("register_archives").load(folder)``"""

    @classmethod
    def name(cls) -> str:
        return SOURCE

    def schema(self) -> StructType:
        return BRONZE_LINES

    def reader(self, schema: StructType) -> ArchiveReader:
        chosen = json.loads(self.options.get("chosen", "{}"))
        if "data_arquivo" in chosen:
            chosen["data_arquivo"] = [dt.date.fromisoformat(m) for m in chosen["data_arquivo"]]
        kind = FilteredArchiveReader if self.options.get("pushdown") == "true" else ArchiveReader
        return kind(self.options["path"], chosen)


def archive_file_lines(
    spark: SparkSession, landing: str, datasets: Sequence[str] | None = None, months: Sequence | None = None
) -> DataFrame:
    """Bronze lines of the archives at any depth under ``landing``.

    Archives of other datasets or months than those asked for are not opened, so
    they may be damaged.  Files that are not register archives are ignored.
    """
    chosen: dict[str, list] = {}
    if datasets is not None:
        chosen["dataset"] = [dataset(name).name for name in datasets]
    if months is not None:
        chosen["data_arquivo"] = [str(m) for m in months]
    spark.dataSource.register(ArchiveSource)
    reader = spark.read.format(SOURCE).option("chosen", json.dumps(chosen))
    return reader.option("pushdown", spark.conf.get(PUSHDOWN, "false")).load(landing)
