"""Command line: curate the store tables or run the store study.

    python -m cadenza curate <store folder> [<output folder>]
    python -m cadenza study <store folder> [<run folder>]
    python -m cadenza query <name> <store folder> <output folder>

``query`` runs one analysis with its default parameters and writes it as
Parquet.  The session comes from ``spark-submit`` or the environment; only
missing defaults are added.
"""

from __future__ import annotations

import argparse
import importlib

from cadenza.session import build_session

_MODULES = ("affinity", "approx", "audits", "customers", "findings", "markets", "models", "network",
            "products", "quality", "retention", "trends")


def find_analysis(name: str):
    """The analysis function called ``name`` in one of the plans modules."""
    for module in _MODULES:
        candidate = getattr(importlib.import_module(f"cadenza.plans.{module}"), name, None)
        if callable(candidate) and not name.startswith("_"):
            return candidate
    raise SystemExit(f"unknown analysis {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cadenza")
    commands = parser.add_subparsers(dest="command", required=True)
    curate = commands.add_parser("curate")
    curate.add_argument("store")
    curate.add_argument("out", nargs="?")
    study = commands.add_parser("study")
    study.add_argument("store")
    study.add_argument("run", nargs="?")
    query = commands.add_parser("query")
    query.add_argument("name")
    query.add_argument("store")
    query.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "curate":
        from cadenza.sources.curate import load_store_tables
        load_store_tables(spark, args.store, args.out).show(truncate=False)
    elif args.command == "study":
        from cadenza.plans.runs import store_analysis_run
        store_analysis_run(spark, args.store, args.run).show(30, truncate=False)
    else:
        find_analysis(args.name)(spark, args.store).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
