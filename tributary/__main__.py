"""Run one job from the command line and write its result as Parquet.

    python -m tributary <job> <tables_dir> <output_path>
    python -m tributary --list

``<job>`` is a job name such as ``statement_monthly_summary`` (the ``*_job`` functions of
``tributary.plans``). The session comes from ``spark-submit`` or the environment; it must name a
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from tributary.plans import card_ledger, employees, product_history, products, profiles, statements

MODULES = (statements, card_ledger, employees, profiles, products, product_history)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tributary", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables_dir and args.output_path):
        parser.error("job, tables_dir and output_path are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tributary-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
