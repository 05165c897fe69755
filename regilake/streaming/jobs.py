"""Continuous ingest with Structured Streaming.

* ``start_archive_ingest`` reads archives as they land (a ``binaryFile``
  file stream, oldest modification time first), unpacks them exactly like
  the batch ingest and appends bronze lines through the Parquet file sink,
  whose commit log makes every archive's lines appear exactly once across
  restarts.
* ``start_companies_to_silver`` types landed bronze line files into silver
  company snapshots the same way, file by file.
* ``start_month_profiles`` publishes a month's gold profile as soon as both
  datasets of that month have landed, and replaces it when a late archive of
  the month arrives.  Its micro-batches write only idempotent outputs (lines
  keyed by batch id, whole-month replacements), so a batch replayed after a
  restart leaves the same result.

All queries take their checkpoint folder as an argument; restarting with
the same checkpoint resumes after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regilake.operators.profile import multi_month_profile
from regilake.schemas import COMPANIES, PARTNERS, DatasetSpec
from regilake.sources.archive_files import unpack_archive_files
from regilake.schemas import BRONZE_LINES
from regilake.sources.archives import archive_index, unpack_lines
from regilake.sources.bronze import typed_records
from regilake.sources.snapshots import read_snapshots, write_months

BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
BRONZE_FILE_LINES = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("linha", T.LongType()),
        T.StructField("conteudo", T.BinaryType()),
    ]
)

#: Files count as new however long before the newest one they were modified.
ANY_AGE = "100000d"


def archive_stream(spark: SparkSession, landing_glob: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Landed archives as a stream, shaped like the batch archive listing.

    ``landing_glob`` selects the archive files, for example
    ``{root}/*/*.zip`` for a ``{root}/{yyyy-MM}/{Prefix}{page}.zip`` layout.
    Files are taken in modification-time order.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .load(landing_glob)
        .select(
            "path",
            F.col("modificationTime").alias("modification_time"),
            "length",
            "content",
        )
    )


def _selected(archives: DataFrame) -> DataFrame:
    return archive_index(archives).where(
        F.col("dataset").isNotNull() & F.col("data_arquivo").isNotNull() & F.col("page").isNotNull()
    )


def start_archive_ingest(
    spark: SparkSession,
    landing_glob: str,
    bronze_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 16,
    read_by_path: bool = False,
) -> StreamingQuery:
    """Unpack arriving archives into bronze lines under dataset and month.

    With ``read_by_path`` the stream carries only the archive paths and the
    members are unpacked by separate tasks that open the files themselves
    (``sources.archive_files``), for archives too large to load as one row.
    """
    arrivals = archive_stream(spark, landing_glob, max_files_per_trigger)
    if read_by_path:
        lines = unpack_archive_files(arrivals.select("path"))
    else:
        lines = unpack_lines(_selected(arrivals))
    writer = (
        lines.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("dataset", "data_arquivo")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(bronze_root)


def start_lines_to_silver(
    spark: SparkSession,
    spec: DatasetSpec,
    lines_dir: str,
    silver_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 16,
) -> StreamingQuery:
    """Type arriving line files (``arquivo, linha, conteudo``) of ``spec`` into silver."""
    lines = (
        spark.readStream.schema(BRONZE_FILE_LINES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .parquet(lines_dir)
    )
    records = typed_records(lines, spec)
    writer = (
        records.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("data_arquivo")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(silver_root)


def start_companies_to_silver(spark: SparkSession, lines_dir: str, silver_root: str,
                              checkpoint: str, **kw) -> StreamingQuery:
    """Type arriving company line files into silver company snapshots."""
    return start_lines_to_silver(spark, COMPANIES, lines_dir, silver_root, checkpoint, **kw)


def start_partners_to_silver(spark: SparkSession, lines_dir: str, silver_root: str,
                             checkpoint: str, **kw) -> StreamingQuery:
    """Type arriving partner line files into silver partner snapshots."""
    return start_lines_to_silver(spark, PARTNERS, lines_dir, silver_root, checkpoint, **kw)


class MonthProfilePublisher:
    """``foreachBatch`` handler that keeps gold in step with landed archives."""

    def __init__(self, out_root: str):
        self.bronze_root = f"{out_root}/bronze"
        self.landed_root = f"{out_root}/landed"
        self.gold_root = f"{out_root}/gold"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        selected = _selected(batch)
        arrived = selected.select("dataset", "data_arquivo").distinct()
        arrived.write.mode("overwrite").parquet(f"{self.landed_root}/batch={batch_id}")
        landed = spark.read.schema("dataset string, data_arquivo date, batch bigint").parquet(self.landed_root)
        touched = landed.where(F.col("batch") == batch_id).select("data_arquivo").distinct()
        months = (
            landed.join(touched, "data_arquivo", "left_semi")
            .groupBy("data_arquivo")
            .agg(F.collect_set("dataset").alias("datasets"))
            .collect()
        )
        if not months:  # no archive of the register in this batch
            return
        target = f"{self.bronze_root}/batch={batch_id}"
        unpack_lines(selected).write.mode("overwrite").partitionBy("dataset", "data_arquivo").parquet(target)
        # An archive without lines counts as landed too.
        ready = [r.data_arquivo for r in months if {COMPANIES.name, PARTNERS.name} <= set(r.datasets)]
        if not ready:
            return
        bronze = read_snapshots(spark, self.bronze_root, BRONZE_LINES)
        of_ready = bronze.where(F.col("data_arquivo").isin(ready))
        companies = typed_records(of_ready.where(F.col("dataset") == COMPANIES.name), COMPANIES)
        partners = typed_records(of_ready.where(F.col("dataset") == PARTNERS.name), PARTNERS)
        gold = multi_month_profile(companies, partners, check=False)
        write_months(gold, self.gold_root)


def start_month_profiles(
    spark: SparkSession,
    landing_glob: str,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 16,
) -> StreamingQuery:
    """Publish each month's gold once both datasets have landed; replace it
    when late archives of the month arrive."""
    writer = (
        archive_stream(spark, landing_glob, max_files_per_trigger)
        .writeStream.foreachBatch(MonthProfilePublisher(out_root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_month_profiles(spark: SparkSession, out_root: str) -> DataFrame:
    """The gold months published so far by ``start_month_profiles``."""
    gold = read_snapshots(spark, f"{out_root}/gold")
    return gold.select("data_arquivo", "cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo")
