"""Command line for the nightly build, publishing and the management report.

    python -m ordermart build        --raw RAW --out OUT [--format parquet|csv]
    python -m ordermart export-csv   --raw RAW --out OUT
    python -m ordermart month-layout --raw RAW --out OUT
    python -m ordermart publish      --built OUT --location LOC [--database DB]
    python -m ordermart erase        --built OUT [--cutoff YYYY-MM-DD]
    python -m ordermart export-jdbc  --raw RAW --url URL [--user U] [--batch-size N]
    python -m ordermart report       --raw RAW | --built OUT  [--month YYYY-MM]
    python -m ordermart check        --raw RAW

Run it with spark-submit on a cluster; it uses the session settings given
there (set spark.checkpoint.dir to a shared folder) plus the library's
recommended SQL settings.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from ordermart.operators.numbering import working_tables_removed
from ordermart.plans import pipeline, quality, reports
from ordermart.plans.build import Build
from ordermart.plans.erasure import CUTOFF, erase_inactive_people
from ordermart.plans.publish import PublishBlocked, publish_build
from ordermart.schemas import PUBLISHED_TABLES
from ordermart.session import recommended_conf
from ordermart.sources.tables import export_jdbc


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("ordermart")
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m ordermart", description="Order analytics on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("build", "export-csv", "month-layout", "publish", "erase", "export-jdbc", "report", "check"):
        s = sub.add_parser(name)
        if name in ("publish", "erase"):
            s.add_argument("--built", required=True, help="output folder of a finished build")
        if name == "erase":
            s.add_argument("--cutoff", default=CUTOFF, help="people whose orders are all older are erased")
            continue
        if name == "publish":
            s.add_argument("--location", required=True, help="folder for published table versions")
            s.add_argument("--database", default=None)
            continue
        # A report can also come from the marts of a finished build.
        source = s.add_mutually_exclusive_group(required=True) if name == "report" else s
        source.add_argument("--raw", required=name != "report", help="folder of the raw exports")
        s.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="raw export format")
        if name in ("build", "export-csv", "month-layout"):
            s.add_argument("--out", required=True, help="output folder")
        if name == "export-jdbc":
            s.add_argument("--url", required=True)
            s.add_argument("--user", default=None, help="the password is read from JDBC_PASSWORD")
            s.add_argument("--driver", default=None, help="JDBC driver class")
            s.add_argument("--batch-size", type=int, default=5000)
        if name == "report":
            source.add_argument("--built", help="output folder of a finished build")
            s.add_argument("--month", default=None, help="report month YYYY-MM; default the latest")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = _session()
    if args.command == "report" and args.built:
        for df in reports.stored_reports(spark, args.built, args.month).values():
            df.show(truncate=False)
        return 0
    if args.command == "publish":
        try:
            publish_build(spark, args.built, args.location, args.database).show(50, truncate=False)
        except PublishBlocked as blocked:
            print(blocked, file=sys.stderr)
            return 1
        return 0
    if args.command == "erase":
        erase_inactive_people(spark, args.built, args.cutoff).show(truncate=False)
        return 0
    b = Build.from_folder(spark, args.raw, args.format)
    if args.command == "build":
        with working_tables_removed(spark):
            pipeline.build_processed_tables(b, args.out).show(50, truncate=False)
    elif args.command == "export-csv":
        pipeline.export_processed_csv(b, args.out).show(50, truncate=False)
    elif args.command == "month-layout":
        counts = pipeline.publish_month_layout(b, args.out)
        for row in counts.orderBy("table_name", "purchase_year_month").toLocalIterator():
            print(*row, sep="\t")
    elif args.command == "export-jdbc":
        props = {k: v for k, v in {"user": args.user, "password": os.environ.get("JDBC_PASSWORD"), "driver": args.driver}.items() if v}
        tables = dict(pipeline.processed_tables(b, with_review_row_id=True))
        written = export_jdbc([(n, tables[n]) for n in PUBLISHED_TABLES], args.url, props, args.batch_size)
        for name, rows in written:
            print(f"{name}\t{rows}")
    elif args.command == "report":
        reports.report_kpi_trend(b, args.month).show(truncate=False)
        reports.report_top_sellers(b, args.month).show(truncate=False)
        reports.report_top_products(b, args.month).show(truncate=False)
    elif args.command == "check":
        checks = {
            "keys": quality.check_primary_keys(b),
            "references": quality.check_foreign_keys(b),
            "types": quality.check_column_types(b),
        }
        found = {}
        for title, df in checks.items():
            found[title] = df.count()
            print(f"== {title}: {found[title]}" + (", the first 50:" if found[title] > 50 else ""))
            df.show(50, truncate=False)
        # Text that doesn't parse becomes null; broken keys and references are put aside when publishing.
        return int(found["keys"] + found["references"] > 0)
    return 0


if __name__ == "__main__":
    sys.exit(main())
