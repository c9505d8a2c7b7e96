"""Command line: build the monthly models, or run one report and write its result.

    python -m transit_risk load   FILE... --warehouse DIR [--options JSON]
    python -m transit_risk build  --warehouse DIR [--source DIR]
    python -m transit_risk report NAME --source DIR --out DIR [--format parquet|csv]
    python -m transit_risk list

``load`` lands CSV snapshots as raw tables and builds the monthly models from them. Its
``--options`` give further arguments of ``csv_scan`` by path, such as
``{"felony_counts_20250210.csv": {"options": {"sep": ";"}, "names": {"Felony Count": "Felony_Count"}}}``.
``--source`` is a folder holding one ``<table>.parquet`` per feed; without it, ``build`` reads
the newest landed snapshots. The session comes from ``spark-submit`` or the cluster defaults;
nothing here sets Spark options.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from transit_risk.plans import cleaned, collisions, crash_patterns, explore, injury_model, model_steps, models, nowcast, places
from transit_risk.plans import quality, restatements, ridership, ridership_forecast, risk, safety_feeds
from transit_risk.sources.raw_load import landed_inputs, raw_load
from transit_risk.sources.tables import read_model_inputs
from transit_risk.sources.warehouse import Warehouse

_MODULES = (
    models, ridership, collisions, safety_feeds, risk, quality, explore, model_steps,
    injury_model, nowcast, restatements, crash_patterns, places, cleaned, ridership_forecast,
)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>(spark, source_dir)`` job of the plans, by name."""
    found = {}
    for module in _MODULES:
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.startswith("run_") and fn.__module__ == module.__name__:
                found[attr[len("run_"):]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="transit_risk", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="land CSV snapshots and build the monthly fact tables from them")
    load.add_argument("files", nargs="+")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--options", type=json.loads, default={})
    build = sub.add_parser("build", help="rebuild and store the four monthly fact tables")
    build.add_argument("--source")
    build.add_argument("--warehouse", required=True)
    report = sub.add_parser("report", help="run one report and write its result")
    report.add_argument("name", choices=sorted(reports()))
    report.add_argument("--source", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in reports():
            print(name)
        return 0
    spark = SparkSession.builder.appName(f"transit-risk-{args.command}").getOrCreate()
    if args.command == "load":
        warehouse = Warehouse(spark, args.warehouse)
        report = raw_load(warehouse, args.files, scan_options=args.options)
        report.show(len(args.files), truncate=False)
        models.build_models(warehouse, landed_inputs(warehouse)).show()
        return 0 if report.where("status = 'failed'").isEmpty() else 1
    if args.command == "build":
        warehouse = Warehouse(spark, args.warehouse)
        feeds = read_model_inputs(spark, args.source) if args.source else landed_inputs(warehouse)
        models.build_models(warehouse, feeds).show()
    else:
        df = reports()[args.name](spark, args.source)
        writer = df.write.mode("errorifexists")
        (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    return 0
