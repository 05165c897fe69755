"""Command line for the main jobs, for use with ``spark-submit``.

    spark-submit --py-files regilake.zip regilake/__main__.py run-month --lake L --out O --month 2025-10
    python -m regilake backfill --lake L --gold O/gold
    python -m regilake profile --lake L --gold O/gold --month 2025-06
    python -m regilake ingest-files --landing 'L/landing/*/*.zip' --bronze O/bronze
    python -m regilake csv-files --landing L/cnpjs --silver O/silver
    python -m regilake archive-files --landing L/landing --out O
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from regilake.plans.layers import csv_files_to_silver
from regilake.plans.pipeline import archive_files_to_gold, backfill, publish_month, run_month
from regilake.sources.catalog import GOLD_TABLE
from regilake.sources.lake import Lake, latest_month


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="regilake")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("run-month", help="one month from landed archives to the published table")
    p.add_argument("--lake", required=True, help="folder with the arquivos_zip table")
    p.add_argument("--out", required=True, help="lake output root (bronze, silver, gold, results)")
    p.add_argument("--month", required=True, help="yyyy-MM")
    p.add_argument("--table", default=GOLD_TABLE)

    b = sub.add_parser("backfill", help="every month with both datasets, resumable")
    b.add_argument("--lake", required=True)
    b.add_argument("--gold", required=True)
    b.add_argument("--start")
    b.add_argument("--end")
    b.add_argument("--months-per-job", type=int, default=6)
    b.add_argument("--table", default=GOLD_TABLE)

    f = sub.add_parser("ingest-files", help="unpack archive files into bronze lines, one task per member")
    f.add_argument("--landing", required=True, help="glob of the archive files, e.g. ROOT/*/*.zip")
    f.add_argument("--bronze", required=True, help="bronze root (partitioned by dataset and month)")

    c = sub.add_parser("csv-files", help="landed CSV files of both datasets into silver snapshots")
    c.add_argument("--landing", required=True, help="folder with {dataset}/{yyyy-MM-dd}/ files")
    c.add_argument("--silver", required=True, help="silver root, one folder per dataset")

    a = sub.add_parser("archive-files", help="every complete month of a folder of archive files to gold")
    a.add_argument("--landing", required=True, help="folder with the archive files, at any depth")
    a.add_argument("--out", required=True, help="lake output root (bronze, silver, gold)")
    a.add_argument("--table", default=GOLD_TABLE)

    g = sub.add_parser("profile", help="publish one silver month's gold profile")
    g.add_argument("--lake", required=True)
    g.add_argument("--gold", required=True)
    g.add_argument("--month")
    g.add_argument("--table", default=GOLD_TABLE)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"regilake-{args.command}").getOrCreate()
    if args.command == "ingest-files":
        from regilake.sources.archive_files import archive_file_listing, unpack_archive_files
        from regilake.sources.snapshots import write_months

        lines = unpack_archive_files(archive_file_listing(spark, args.landing))
        write_months(lines, args.bronze, partition=("dataset", "data_arquivo"))
        print(json.dumps({"bronze": args.bronze}))
        return
    if args.command == "csv-files":
        rows = csv_files_to_silver(spark, args.landing, args.silver)
        print(json.dumps({"silver": args.silver, "rows": rows.count()}))
        return
    if args.command == "archive-files":
        report = archive_files_to_gold(spark, args.landing, args.out, table=args.table)
        print(json.dumps({"computed": [str(m) for m in report.computed],
                          "skipped": {str(k): v for k, v in report.skipped.items()}}))
        return
    lake = Lake(spark, args.lake)
    if args.command == "run-month":
        rows = run_month(spark, lake.archives(), args.out, args.month, table=args.table)
        print(json.dumps({"month": args.month, "rows": rows.count()}))
    elif args.command == "backfill":
        report = backfill(spark, lake, args.gold, start=args.start, end=args.end,
                          months_per_job=args.months_per_job, table=args.table)
        print(json.dumps({
            "computed": [str(m) for m in report.computed],
            "skipped": {str(k): v for k, v in report.skipped.items()},
            "already_published": [str(m) for m in report.already_published],
        }))
    else:
        companies = lake.companies()
        month = args.month or latest_month(companies)
        publish_month(spark, companies, lake.partners(), args.gold, month, table=args.table)
        print(json.dumps({"month": str(month)}))


if __name__ == "__main__":
    main()
