"""Command line: refresh the lake, or write one report.

    python -m rentlake.cli refresh --lake hdfs:///lake --run-id 2025-01-31 --export /data/export
    python -m rentlake.cli refresh --lake hdfs:///lake --run-id 2025-01-31 \\
        --jdbc-url jdbc:mysql://db/rental --jdbc-properties /etc/rental/jdbc.properties
    python -m rentlake.cli report monthly_revenue_by_branch --export /data/export --out hdfs:///reports/m

A JDBC properties file holds ``key=value`` lines (user, password, driver,
SSL options); secret values, also those in the URL, are masked in reports.
``--table`` limits a refresh to the tables named.  ``--split
loc_pedido_locacao:nr_pedido:1:2000000000:64`` reads a large table over 64
connections, each with its own range of the column.
"""

from __future__ import annotations

import argparse
import importlib

from rentlake.session import build_session

REPORT_MODULES = ["cleansing", "extracts", "dimensions", "facts", "orders", "revenue", "branches",
                  "flows", "fleet", "homes", "customers", "quotes", "retention", "approx", "quality", "learning", "primitives"]


def _properties(path: str) -> dict[str, str]:
    props = {}
    with open(path, encoding="utf-8") as fh:
        for line in fh:
            line = line.strip()
            if line and not line.startswith("#") and "=" in line:
                key, value = line.split("=", 1)
                props[key.strip()] = value.strip()
    return props


def _split(text: str) -> tuple[str, dict[str, object]]:
    """Split options of one table, from ``table:column:lower:upper:partitions``."""
    try:
        table, column, lower, upper, partitions = text.split(":")
        return table, {"column": column, "lower": int(lower), "upper": int(upper), "partitions": int(partitions)}
    except ValueError:
        raise argparse.ArgumentTypeError("expected table:column:lower:upper:partitions") from None


def find_report(name: str):
    """The ``run_<name>`` function of the plans modules."""
    for module_name in REPORT_MODULES:
        module = importlib.import_module(f"rentlake.plans.{module_name}")
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rentlake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh_cmd = sub.add_parser("refresh", help="run ingestion, cleansing, extracts and marts")
    refresh_cmd.add_argument("--lake", required=True)
    refresh_cmd.add_argument("--run-id", required=True)
    refresh_cmd.add_argument("--export", help="folder of <table>.parquet files to ingest")
    refresh_cmd.add_argument("--jdbc-url")
    refresh_cmd.add_argument("--jdbc-properties")
    refresh_cmd.add_argument("--table", action="append", dest="tables", help="a source table; all by default")
    refresh_cmd.add_argument("--split", action="append", type=_split, default=[], help="table:column:lower:upper:partitions")
    report_cmd = sub.add_parser("report", help="write one report computed from a raw export")
    report_cmd.add_argument("name")
    report_cmd.add_argument("--export", required=True)
    report_cmd.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(f"rentlake-{args.command}")
    if args.command == "refresh":
        from rentlake.jobs import layers, refresh
        if args.export:
            reader = layers.parquet_export_reader(spark, args.export)
        elif args.jdbc_url and args.jdbc_properties:
            reader = layers.jdbc_reader(spark, args.jdbc_url, _properties(args.jdbc_properties), dict(args.split))
        else:
            raise SystemExit("give --export or --jdbc-url with --jdbc-properties")
        report = refresh.lake_refresh(spark, reader, args.lake, args.run_id, args.tables)
        report.show(report.count(), truncate=False)
        if report.where("status = 'failed'").limit(1).count():
            raise SystemExit(1)
    else:
        from rentlake.sources.lake import overwrite_table
        rows = overwrite_table(find_report(args.name)(spark, args.export), args.out)
        print(f"{args.name}: {rows} rows written to {args.out}")


if __name__ == "__main__":
    main()
