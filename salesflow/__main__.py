"""Command line: run the ETL job, optionally exporting the wide table to a database.

    python -m salesflow etl --input /data/raw --output /data/out
    python -m salesflow etl --input /data/raw --output /data/out --export \\
        --jdbc-url jdbc:postgresql://host/db --jdbc-user etl --jdbc-password-env ETL_DB_PASSWORD
    python -m salesflow marts --input /data/raw --output /data/marts

The database password is read from the environment variable the caller names, never from code.
Without ``--master`` the session comes from the environment (spark-submit settings).
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import SparkSession

from salesflow.plans.etl import run_etl
from salesflow.plans.suite import publish_marts
from salesflow.session import ensure_checkpoint_dir
from salesflow.sinks.jdbc import JdbcTarget


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("salesflow")
    if master:
        builder = builder.master(master)
    spark = builder.config("spark.ui.showConsoleProgress", "false").getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _target(args) -> JdbcTarget | None:
    if not args.jdbc_url:
        return None
    props = {}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    return JdbcTarget(args.jdbc_url, props, max_connections=args.jdbc_connections)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesflow")
    parser.add_argument("command", choices=["etl", "marts"])
    parser.add_argument("--input", required=True, help="folder with the five raw tables")
    parser.add_argument("--output", required=True, help="folder for the outputs (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--export", action="store_true", help="also replace the database table ventas_limpia")
    parser.add_argument("--approximate-medians", action="store_true")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env", help="environment variable holding the password")
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--jdbc-connections", type=int, default=8)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = _session(args.master)
    target = _target(args)
    if args.export and target is None:
        parser.error("--export needs --jdbc-url")
    result = run_etl(
        spark, args.input, args.output if args.command == "etl" else f"{args.output.rstrip('/')}/_etl",
        export=target if args.export else None, fmt=args.format, approximate=args.approximate_medians,
    )
    summary = {"wide": result.wide_path, "report": result.report_path, "rows": result.prepared.validation["n_rows"]}
    if result.exported_rows is not None:
        summary["exported_rows"] = result.exported_rows
    if args.command == "marts":
        holidays = result.prepared.holiday_dates()
        written = publish_marts(
            result.prepared.wide, holidays, folder=None if target else args.output, jdbc=target
        )
        summary["marts"] = {r["table_name"]: r["n_rows"] for r in written.collect()}
    print(json.dumps(summary, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
