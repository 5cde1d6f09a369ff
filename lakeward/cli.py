"""Command line for the upkeep jobs, meant for ``spark-submit``.

    spark-submit -m lakeward.cli overwrite --database hr --table dimcompany --key companycode --root s3a://curated
    python -m lakeward.cli convert-json s3a://raw s3a://raw-parquet --resume
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakeward", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    for name in ("overwrite", "snapshot", "publish"):
        s = sub.add_parser(name, help=f"{name} a catalog table partitioned by a key")
        s.add_argument("--database", required=True)
        s.add_argument("--table", required=True)
        s.add_argument("--key", required=True)
        s.add_argument("--root", required=True, help="output root; the table is written below it")
        if name != "overwrite":
            s.add_argument("--run-date", help="YYYY-MM-DD, default today")

    r = sub.add_parser("register", help="register each first-level folder of a root")
    r.add_argument("root")
    r.add_argument("--database", required=True)

    c = sub.add_parser("count-catalog", help="count every table and view; write a CSV report")
    c.add_argument("report")
    c.add_argument("--database", action="append", help="limit to these databases")

    j = sub.add_parser("convert-json", help="convert a JSON folder tree to Parquet")
    j.add_argument("input")
    j.add_argument("output")
    j.add_argument("--overwrite", action="store_true")
    j.add_argument("--resume", action="store_true")
    j.add_argument("--parallelism", type=int, default=8)
    j.add_argument("--files", action="append", default=[], metavar="FOLDER=N",
                   help="write N Parquet files for this folder instead of one")
    j.add_argument("--quarantine", help="Parquet list of files to set aside (object_key or path)")

    s = sub.add_parser("run-specs", help="run a table of partitioning specs")
    s.add_argument("specs", help="Parquet path of the spec table")
    s.add_argument("base", help="root under which each target bucket is a folder")
    s.add_argument("--run-date")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"lakeward-{args.command}").getOrCreate()
    if args.command in ("overwrite", "snapshot", "publish"):
        from lakeward.operators import partitioning as P
        from lakeward.sources.catalog import scan_table

        if args.command == "publish":
            print(P.publish_partitioned(spark, args.database, args.table, args.root, args.key,
                                        args.run_date))
            return 0
        df = scan_table(spark, args.database, args.table)
        if args.command == "overwrite":
            print(P.write_partitioned(df, f"{args.root.rstrip('/')}/{args.table}", args.key))
        else:
            print(P.write_snapshot(df, args.root, args.table, args.key, args.run_date))
        return 0
    if args.command == "register":
        from lakeward.plans.register import register_tables

        register_tables(spark, args.root, args.database).show(truncate=False)
        return 0
    if args.command == "count-catalog":
        from lakeward.operators.counts import count_all_tables, write_count_report

        report = count_all_tables(spark, args.database).cache()
        write_count_report(report, args.report)
        report.show(truncate=False)
        return 1 if report.where("error IS NOT NULL").count() else 0
    if args.command == "convert-json":
        from lakeward.plans.json_tree import convert_json_tree

        sizes = {folder: int(n) for folder, _, n in (f.rpartition("=") for f in args.files)}
        result = convert_json_tree(spark, args.input, args.output, files_per_folder=sizes,
                                   exclude=spark.read.parquet(args.quarantine) if args.quarantine else None,
                                   mode="overwrite" if args.overwrite else "errorifexists",
                                   resume=args.resume, parallelism=args.parallelism).cache()
        result.show(truncate=False)
        return 1 if result.where("error IS NOT NULL").count() else 0
    from lakeward.plans.spec_run import read_specs, run_specs

    specs = read_specs(spark.read.parquet(args.specs))
    run_specs(spark, specs, args.base, args.run_date).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
