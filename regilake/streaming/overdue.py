"""Reports months that still lack a dataset some days after their first archive landed.

The stream carries archive names and landing times only.  Between micro-batches one
row per month is kept: when each dataset first landed and whether the month was
reported.  The rows of the last two micro-batches are stored, so that one repeated
after a stop starts from the same state and writes the same report again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regilake.schemas import COMPANIES, PARTNERS
from regilake.sources.archives import archive_index
from regilake.streaming.jobs import archive_stream

GRACE_HOURS = 96

MONTHS = "data_arquivo date, companies timestamp, partners timestamp, latest timestamp, reported boolean"
REPORTS = "data_arquivo date, missing string, first_landed timestamp, deadline timestamp"


def month_arrivals(archives: DataFrame) -> DataFrame:
    """Per month of an archive listing, when each dataset first landed and anything last did."""
    found = archive_index(archives).where("dataset is not null and data_arquivo is not null and page is not null")

    def first(dataset: str):
        return F.min(F.when(F.col("dataset") == dataset, F.col("modification_time")))

    return found.groupBy("data_arquivo").agg(
        first(COMPANIES.name).alias("companies"),
        first(PARTNERS.name).alias("partners"),
        F.max("modification_time").alias("latest"),
        F.lit(False).alias("reported"),
    )


def overdue(months: DataFrame, grace_hours: int = GRACE_HOURS) -> DataFrame:
    """``months`` with ``missing``, the dataset that had not landed by the deadline, else null.

    A deadline has passed once any archive landed after it.
    """
    clock = months.agg(F.unix_micros(F.max("latest"))).first()[0]
    landed = F.least("companies", "partners")
    late = [F.coalesce(F.col(c) > F.col("deadline"), F.lit(True)) for c in ("companies", "partners")]
    missing = F.when(late[0], COMPANIES.name).when(late[1], PARTNERS.name)
    return (
        months.withColumn("first_landed", landed)
        .withColumn("deadline", landed + F.make_dt_interval(hours=F.lit(grace_hours)))
        .withColumn("missing", F.when(F.timestamp_micros(F.lit(clock).cast("bigint")) > F.col("deadline"), missing))
    )


class OverdueReporter:
    """Adds each micro-batch of archives to the months and reports those newly overdue."""

    def __init__(self, out_root: str, grace_hours: int):
        self.out_root, self.grace_hours = out_root, grace_hours

    def _months(self, batch_id: int) -> str:
        return f"{self.out_root}/months-{batch_id % 2}"

    def __call__(self, archives: DataFrame, batch_id: int) -> None:
        months = month_arrivals(archives)
        if batch_id:
            before = archives.sparkSession.read.schema(MONTHS).parquet(self._months(batch_id - 1))
            months = before.unionByName(months).groupBy("data_arquivo").agg(
                F.min("companies").alias("companies"),
                F.min("partners").alias("partners"),
                F.max("latest").alias("latest"),
                F.bool_or("reported").alias("reported"),
            )
        checked = overdue(months, self.grace_hours)
        new = checked.where("missing is not null and not reported")
        reports = new.select("data_arquivo", "missing", "first_landed", "deadline")
        reports.write.mode("overwrite").parquet(f"{self.out_root}/reports/batch={batch_id}")
        kept = checked.withColumn("reported", F.col("reported") | F.col("missing").isNotNull())
        kept.select("data_arquivo", "companies", "partners", "latest", "reported").coalesce(1).write.mode(
            "overwrite"
        ).parquet(self._months(batch_id))


def start_overdue_months(
    spark: SparkSession,
    landing_glob: str,
    out_root: str,
    checkpoint: str,
    grace_hours: int = GRACE_HOURS,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Report each month once that lacks a dataset ``grace_hours`` after its first archive.

    A report stays when the dataset lands later.  ``out_root`` belongs to this job
    and its ``checkpoint``: a new checkpoint needs a new folder.
    """
    writer = (
        archive_stream(spark, landing_glob, max_files_per_trigger)
        .drop("content")
        .writeStream.foreachBatch(OverdueReporter(out_root, grace_hours))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_overdue_months(spark: SparkSession, out_root: str) -> DataFrame:
    """The months reported so far by ``start_overdue_months``."""
    return spark.read.schema(REPORTS).parquet(f"{out_root}/reports/*")
