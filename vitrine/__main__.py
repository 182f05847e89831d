"""Command line: run one job over a folder of tables and write its result.

    python -m vitrine top_products_by_state /data/shop /out/top_products
    spark-submit --py-files vitrine.zip vitrine/__main__.py top_products_by_state /data/shop /out/top_products
    python -m vitrine --list

Jobs are the functions of ``vitrine.plans`` that take ``(spark, base)``. The result is
written as Parquet (or ``--format csv|json|orc``), replacing what was at the output path.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

import vitrine.plans


def jobs() -> dict[str, Callable]:
    """Every function of ``vitrine.plans`` whose parameters start with ``(spark, base)``."""
    found: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(vitrine.plans.__path__):
        if info.name.startswith("_"):
            continue
        module = importlib.import_module(f"vitrine.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            returns_table = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame") or getattr(
                sig.return_annotation, "__name__", ""
            ) == "DataFrame"
            if [p.name for p in params[:2]] == ["spark", "base"] and len(required) == 2 and returns_table:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("out", nargs="?", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(registry))
        return 0
    if args.job not in registry or not args.base or not args.out:
        parser.error("give a known job, the table folder and an output folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"vitrine-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.base)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
