"""Command line: run one query over a folder of tables and write the result.

    python -m sitewatch <query> <input folder> <output folder> [--format parquet|json|csv]
    python -m sitewatch --list

The output folder must not exist yet; results are never written over
existing data.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from sitewatch import streaming
from sitewatch.plans import published, queries


def available() -> dict:
    """Every query function of (spark, folder), by name; one that also publishes
    its feeds goes before its plain form."""
    found = {}
    for module in (queries, streaming, published):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ not in (queries.__name__, streaming.runs.__name__, published.__name__):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="sitewatch", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("source", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("target", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.query:
        print("\n".join(f"{n:28s} {(names[n].__doc__ or '').strip().splitlines()[0]}" for n in sorted(names)))
        return 0
    if args.query not in names or not args.source or not args.target:
        parser.error("give a known query, an input folder and an output folder")
    spark = SparkSession.builder.appName(f"sitewatch-{args.query}").getOrCreate()
    result = names[args.query](spark, args.source)
    writer = result.write.format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
